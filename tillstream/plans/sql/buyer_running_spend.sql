SELECT
    order_id, user_id, event_time, amount,
    count(*) OVER history AS orders_so_far,
    coalesce(sum(amount) FILTER (isfinite(amount)) OVER history, 0) AS spend_so_far,
    max(event_time) OVER (history RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS previous_time
FROM bronze_orders
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY event_time)
