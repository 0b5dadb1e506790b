WITH lags AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, kafka_ingest_time) AS hour_start,
        epoch_us(kafka_ingest_time) - epoch_us(event_time) AS lag
    FROM bronze_orders
    WHERE event_time IS NOT NULL
)
SELECT
    hour_start,
    count(*) AS orders,
    count(*) FILTER (lag < 0) AS ahead_orders,
    count(*) FILTER (lag > 120000000) AS slow_orders,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_us,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_us,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_us,
    max(lag) AS max_us
FROM lags
GROUP BY hour_start
