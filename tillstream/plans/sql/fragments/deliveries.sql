-- The non-empty four-hour blocks of the topic, numbered from 0.
SELECT block, row_number() OVER (ORDER BY block) - 1 AS delivery
FROM (SELECT DISTINCT time_bucket(INTERVAL 4 HOUR, timestamp) AS block FROM order_topic)
