WITH objects AS (SELECT topic_partition, topic_offset, true AS is_object FROM ({{payload_objects}}))
SELECT
    topic_partition,
    topic_offset,
    timestamp,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN is_object THEN 'no_order_id'
        ELSE 'not_an_object'
    END AS reason,
    octet_length(value) AS value_bytes
FROM order_topic
LEFT JOIN objects USING (topic_partition, topic_offset)
ANTI JOIN ({{decoded_orders}}) USING (topic_partition, topic_offset)
