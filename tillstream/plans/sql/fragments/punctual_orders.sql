-- Delivered orders whose minute wasn't closed by the deliveries before the previous one.
WITH delivered AS ({{delivered_orders}}),
peaks AS (SELECT delivery, max(event_time) AS peak FROM delivered GROUP BY delivery)
FROM delivered
WHERE NOT EXISTS (
    FROM peaks
    WHERE peaks.delivery <= delivered.delivery - 2
        AND time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 3 MINUTE <= peak
)
