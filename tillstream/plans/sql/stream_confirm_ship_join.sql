WITH identified AS (FROM ({{decoded_orders}}) WHERE order_id <> '')
SELECT DISTINCT
    order_id,
    confirmed.event_time AS confirmed_at,
    shipped.event_time AS shipped_at,
    epoch_us(shipped.event_time) - epoch_us(confirmed.event_time) AS wait_us
FROM identified AS confirmed JOIN identified AS shipped USING (order_id)
WHERE confirmed.status = 'confirmed'
    AND shipped.status = 'shipped'
    AND shipped.event_time BETWEEN confirmed.event_time AND confirmed.event_time + INTERVAL 6 HOUR
