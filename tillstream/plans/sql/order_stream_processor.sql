WITH counted AS ({{decoded_orders}}),
windows AS (
    SELECT *, window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM counted) AS closed
    FROM ({{minute_windows}})
),
bronze AS (SELECT category, count(*) AS bronze_rows FROM counted GROUP BY category)
SELECT
    bronze.category,
    bronze_rows,
    count(*) FILTER (closed) AS silver_windows,
    coalesce(sum(order_count) FILTER (closed), 0)::BIGINT AS silver_orders,
    sum(total_revenue) FILTER (closed) AS silver_revenue,
    count(window_start) AS preview_windows,
    coalesce(sum(order_count), 0)::BIGINT AS preview_orders
FROM bronze LEFT JOIN windows ON bronze.category IS NOT DISTINCT FROM windows.category
GROUP BY ALL
