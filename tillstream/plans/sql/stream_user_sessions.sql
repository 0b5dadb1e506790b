WITH placed AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous
    FROM ({{decoded_orders}})
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (event_time > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM placed
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) + INTERVAL 30 MINUTE AS session_end,
    count(*) AS orders,
    {{finite_revenue}} AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY user_id, visit
HAVING session_end + INTERVAL 2 MINUTE <= (SELECT date_trunc('millisecond', max(event_time)) FROM placed)
