WITH kept AS MATERIALIZED ({{decoded_orders}}),
rejected AS MATERIALIZED (
    SELECT timestamp, try(decode(key)) AS order_id, try(decode(value)) AS payload
    FROM order_topic ANTI JOIN kept USING (topic_partition, topic_offset)
    WHERE json_valid(payload)
),
mended AS MATERIALIZED (
    SELECT timestamp, json_merge_patch(payload, json_object('order_id', order_id))::VARCHAR AS text
    FROM rejected WHERE json_type(payload) = 'OBJECT' AND order_id IS NOT NULL AND json_keys(payload) != []
    UNION ALL
    SELECT timestamp, unnest(payload ->> '$[*]') FROM rejected WHERE json_type(payload) = 'ARRAY'
),
replayed AS (
    WITH order_topic AS (
        SELECT 0 AS topic_partition, row_number() OVER () AS topic_offset, timestamp, encode(text) AS value
        FROM mended
    )
    FROM ({{decoded_orders}})
)
{{missing_events}}
