WITH counted AS (
    SELECT DISTINCT * EXCLUDE (kafka_ingest_time, topic_partition, topic_offset) FROM ({{decoded_orders}})
)
FROM ({{minute_windows}})
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM counted)
