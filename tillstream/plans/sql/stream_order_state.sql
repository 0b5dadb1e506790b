SELECT
    order_id, user_id, product, category, amount, quantity, status, event_time,
    count(*) OVER (PARTITION BY order_id) AS event_count
FROM ({{decoded_orders}})
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_time DESC NULLS LAST, kafka_ingest_time DESC, topic_partition DESC, topic_offset DESC
) = 1
