WITH counted AS ({{decoded_orders}})
SELECT
    time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
    category,
    sum(total_revenue) AS total_revenue,
    sum(order_count)::BIGINT AS order_count,
    count(*) AS active_minutes,
    max(order_count) AS peak_orders,
    first(window_start ORDER BY order_count DESC, window_start) AS peak_minute
FROM ({{minute_windows}})
WHERE hour_start + INTERVAL 62 MINUTE <= (SELECT max(event_time) FROM counted)
GROUP BY ALL
