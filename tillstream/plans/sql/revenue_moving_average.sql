WITH totals AS ({{minute_totals}}),
grid AS (
    SELECT midnight, step, midnight + to_minutes(step) AS minute
    FROM (SELECT DISTINCT time_bucket(INTERVAL 24 HOUR, minute) AS midnight FROM totals),
        range(-14, 1440) AS steps (step)
)
SELECT
    minute AS window_start,
    coalesce(totals.orders, 0) AS orders,
    coalesce(totals.revenue, 0) AS revenue,
    coalesce(sum(totals.revenue) OVER (PARTITION BY midnight ORDER BY step ROWS 14 PRECEDING), 0) / 15 AS moving_avg,
    coalesce(sum(totals.revenue) FILTER (step >= 0) OVER (PARTITION BY midnight ORDER BY step), 0) AS day_to_date
FROM grid LEFT JOIN totals USING (minute)
QUALIFY step >= 0
