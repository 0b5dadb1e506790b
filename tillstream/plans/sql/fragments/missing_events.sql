-- The earliest copy of each event in `replayed` that `kept` lacks.
SELECT
    order_id, user_id, product, category, amount, quantity, status, timestamp,
    min(kafka_ingest_time) AS kafka_ingest_time,
    event_time
FROM replayed
WHERE NOT EXISTS (
    FROM kept
    WHERE kept.order_id = replayed.order_id
        AND kept.user_id IS NOT DISTINCT FROM replayed.user_id
        AND kept.product IS NOT DISTINCT FROM replayed.product
        AND kept.category IS NOT DISTINCT FROM replayed.category
        AND kept.amount IS NOT DISTINCT FROM replayed.amount
        AND kept.quantity IS NOT DISTINCT FROM replayed.quantity
        AND kept.status IS NOT DISTINCT FROM replayed.status
        AND kept.timestamp IS NOT DISTINCT FROM replayed.timestamp
)
GROUP BY ALL
