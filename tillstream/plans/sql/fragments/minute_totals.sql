SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS minute, count(*) AS orders, {{finite_revenue}} AS revenue
FROM bronze_orders
WHERE event_time IS NOT NULL
GROUP BY ALL
