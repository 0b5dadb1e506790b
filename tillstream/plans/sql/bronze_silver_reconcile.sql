WITH judged AS (
    SELECT category, amount, CASE
        WHEN event_time IS NULL THEN 'untimed'
        WHEN window_end + INTERVAL 2 MINUTE <= horizon THEN 'late'
        WHEN window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM bronze_orders) THEN 'silver'
        ELSE 'open'
    END AS fate
    FROM ({{orders_with_horizon}})
)
SELECT
    category,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'untimed') AS untimed_rows,
    count(*) FILTER (fate = 'late') AS late_rows,
    count(*) FILTER (fate = 'silver') AS silver_rows,
    count(*) FILTER (fate = 'open') AS open_rows,
    {{finite_revenue}} AS bronze_revenue,
    coalesce(sum(amount) FILTER (isfinite(amount) AND fate = 'untimed'), 0) AS untimed_revenue,
    coalesce(sum(amount) FILTER (isfinite(amount) AND fate = 'late'), 0) AS late_revenue,
    coalesce(sum(amount) FILTER (isfinite(amount) AND fate = 'silver'), 0) AS silver_revenue,
    coalesce(sum(amount) FILTER (isfinite(amount) AND fate = 'open'), 0) AS open_revenue
FROM judged
GROUP BY category
