-- Silver rows for the orders of the relation `counted`.
SELECT
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
    category,
    {{window_measures}}
FROM counted
WHERE event_time IS NOT NULL
GROUP BY ALL
