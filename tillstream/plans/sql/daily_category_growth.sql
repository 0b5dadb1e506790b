WITH daily AS (
    SELECT {{event_date}} AS event_date, category, count(*) AS orders, {{finite_revenue}} AS revenue
    FROM bronze_orders
    WHERE event_time IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
shop AS (SELECT event_date, sum(revenue) AS revenue FROM daily GROUP BY event_date)
SELECT
    today.*,
    CASE WHEN shop.revenue >= 0.005 THEN today.revenue / shop.revenue END AS day_share,
    CASE WHEN day_before.revenue >= 0.005 THEN today.revenue / day_before.revenue END AS day_ratio,
    CASE WHEN week_before.revenue >= 0.005 THEN today.revenue / week_before.revenue END AS week_ratio
FROM daily AS today
JOIN shop ON shop.event_date = today.event_date
LEFT JOIN daily AS day_before
    ON day_before.category = today.category AND day_before.event_date = today.event_date - 1
LEFT JOIN daily AS week_before
    ON week_before.category = today.category AND week_before.event_date = today.event_date - 7
