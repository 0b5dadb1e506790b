WITH steps AS (FROM bronze_orders WHERE order_id <> '' AND event_time IS NOT NULL),
placed AS (SELECT order_id, min(event_time) AS placed_at FROM steps WHERE status = 'pending' GROUP BY order_id),
confirmed AS (
    SELECT order_id, min(event_time) AS confirmed_at
    FROM steps JOIN placed USING (order_id)
    WHERE status = 'confirmed' AND event_time >= placed_at
    GROUP BY order_id
),
shipped AS (
    SELECT order_id, min(event_time) AS shipped_at
    FROM steps JOIN confirmed USING (order_id)
    WHERE status = 'shipped' AND event_time >= confirmed_at
    GROUP BY order_id
)
SELECT
    (placed_at AT TIME ZONE 'UTC')::DATE AS pending_date,
    count(*) AS pending_orders,
    count(confirmed_at) AS confirmed_orders,
    count(shipped_at) AS shipped_orders,
    avg(epoch_us(confirmed_at) - epoch_us(placed_at)) / 1e6 AS avg_confirm_seconds,
    avg(epoch_us(shipped_at) - epoch_us(confirmed_at)) / 1e6 AS avg_ship_seconds
FROM placed LEFT JOIN confirmed USING (order_id) LEFT JOIN shipped USING (order_id)
GROUP BY ALL
