SELECT
    topic_partition,
    lag(topic_offset) OVER positions + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    topic_offset - lag(topic_offset) OVER positions - 1 AS missing_records,
    lag(timestamp) OVER positions AS time_before,
    timestamp AS time_after
FROM order_topic
WINDOW positions AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_records > 0
