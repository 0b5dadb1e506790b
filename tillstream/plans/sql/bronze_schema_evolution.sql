WITH additions AS (
    SELECT
        record_time AS kafka_ingest_time,
        max(text) FILTER (field = 'channel') AS channel,
        max(try_cast(text AS DOUBLE)) FILTER (
            field = 'discount'
            AND (type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR text IN ('NaN', 'Infinity', '-Infinity'))
        ) AS discount
    FROM ({{payload_members}})
    GROUP BY topic_partition, topic_offset, record_time
    HAVING count(text) FILTER (field = 'order_id') > 0
)
SELECT
    (kafka_ingest_time AT TIME ZONE 'UTC')::DATE AS ingest_date,
    channel,
    count(*) AS orders,
    count(discount) AS discounts,
    avg(discount) FILTER (isfinite(discount)) AS avg_discount
FROM (FROM bronze_orders UNION ALL BY NAME FROM additions)
GROUP BY ALL
