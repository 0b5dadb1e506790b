WITH decoded AS ({{decoded_orders}}),
repeated AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(back) AS window_start
    FROM decoded, range(5) AS steps (back)
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    category,
    {{window_measures}}
FROM repeated
WHERE window_start + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM decoded)
GROUP BY ALL
