SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT user_id, max(event_time) AS last_order, count(*) AS orders, round({{finite_revenue}}, 2) AS spend
    FROM bronze_orders
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
