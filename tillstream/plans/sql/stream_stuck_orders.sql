WITH steps AS (
    FROM ({{decoded_orders}}) WHERE order_id <> '' AND status IN ('pending', 'confirmed', 'shipped')
),
placed AS (
    SELECT order_id, min(event_time) AS pending_at, min(event_time) + INTERVAL 1 HOUR AS deadline
    FROM steps
    WHERE status = 'pending'
    GROUP BY order_id
)
FROM placed
WHERE date_trunc('millisecond', deadline) + INTERVAL 2 MINUTE
        < (SELECT date_trunc('millisecond', max(event_time)) FROM steps)
    AND NOT EXISTS (
        FROM steps WHERE steps.order_id = placed.order_id AND status <> 'pending' AND event_time <= deadline
    )
