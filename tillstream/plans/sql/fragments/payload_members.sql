-- The top-level members of each payload object; of a repeated name, the last.
WITH objects AS MATERIALIZED ({{payload_objects}})
SELECT
    topic_partition,
    topic_offset,
    timestamp AS record_time,
    member.key AS field,
    member.type AS type,
    member.value ->> '$' AS text
FROM objects, json_each(payload) AS member
QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset, field ORDER BY member.id DESC) = 1
