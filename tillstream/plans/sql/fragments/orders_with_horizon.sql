-- Bronze rows with the greatest event time ingested at least two ten-second slots earlier.
WITH slotted AS (SELECT *, time_bucket(INTERVAL 10 SECOND, kafka_ingest_time) AS slot FROM bronze_orders),
peaks AS (
    SELECT slot + INTERVAL 20 SECOND AS known_from, max(max(event_time)) OVER (ORDER BY slot) AS horizon
    FROM slotted
    GROUP BY slot
)
SELECT slotted.*, horizon, time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end
FROM slotted ASOF LEFT JOIN peaks ON slot >= known_from
