WITH stamped AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute FROM order_topic),
counted AS (SELECT *, count(*) OVER (PARTITION BY topic_partition, minute) AS in_minute FROM stamped)
SELECT
    topic_partition,
    count(*) AS records,
    count(*) - count(key) AS keyless_records,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    max(in_minute) AS peak_records,
    first(minute ORDER BY in_minute DESC, minute) AS peak_minute
FROM counted
GROUP BY topic_partition
