WITH slotted AS (SELECT *, time_bucket(INTERVAL 10 SECOND, kafka_ingest_time) AS slot FROM bronze_orders),
seen AS (
    SELECT DISTINCT
        slot + INTERVAL 20 SECOND AS slot,
        max(event_time) OVER so_far AS horizon,
        max(if(event_time > kafka_ingest_time, kafka_ingest_time, event_time)) OVER so_far AS capped_horizon
    FROM slotted
    WINDOW so_far AS (ORDER BY slot)
),
judged AS (
    SELECT
        *,
        time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 3 MINUTE AS closes_at,
        closes_at <= horizon AS is_lost,
        is_lost AND closes_at > capped_horizon AS is_avoidable
    FROM slotted ASOF LEFT JOIN seen USING (slot)
)
SELECT
    (kafka_ingest_time AT TIME ZONE 'UTC')::DATE AS ingest_date,
    count(*) FILTER (event_time > kafka_ingest_time) AS ahead_orders,
    count(*) FILTER (is_lost) AS lost_orders,
    count(*) FILTER (is_avoidable) AS avoidable_orders,
    coalesce(sum(amount) FILTER (is_avoidable AND isfinite(amount)), 0) AS avoidable_revenue
FROM judged
GROUP BY ingest_date
