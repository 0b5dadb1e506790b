WITH actual AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, category, count(*) AS bronze_orders
    FROM ({{decoded_orders}})
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    actual.window_start,
    actual.category,
    coalesce(streamed.order_count, 0) AS silver_orders,
    bronze_orders,
    CASE WHEN silver_orders = 0 THEN 'missing' WHEN silver_orders < bronze_orders THEN 'short' ELSE 'excess' END AS state
FROM actual
LEFT JOIN ({{streamed_silver}}) AS streamed
    ON streamed.window_start = actual.window_start AND streamed.category IS NOT DISTINCT FROM actual.category
WHERE silver_orders != bronze_orders
