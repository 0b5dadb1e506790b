-- The bronze columns and the topic position of each record that holds an order.
WITH members AS ({{payload_members}}),
events AS (
    SELECT
        max(text) FILTER (field = 'order_id') AS order_id,
        max(text) FILTER (field = 'user_id') AS user_id,
        max(text) FILTER (field = 'product') AS product,
        max(text) FILTER (field = 'category') AS category,
        max(try_cast(text AS DOUBLE)) FILTER (
            field = 'amount'
            AND (type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR text IN ('NaN', 'Infinity', '-Infinity'))
        ) AS amount,
        max(try_cast(text AS INTEGER)) FILTER (field = 'quantity' AND type IN ('BIGINT', 'UBIGINT')) AS quantity,
        max(text) FILTER (field = 'status') AS status,
        max(text) FILTER (field = 'timestamp') AS timestamp,
        record_time AS kafka_ingest_time,
        topic_partition,
        topic_offset
    FROM members
    GROUP BY ALL
)
SELECT
    * EXCLUDE (topic_partition, topic_offset),
    CASE
        WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT[\d:.]+')
            THEN try_cast(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(timestamp AS TIMESTAMPTZ)
    END AS event_time,
    topic_partition,
    topic_offset
FROM events
WHERE order_id IS NOT NULL
