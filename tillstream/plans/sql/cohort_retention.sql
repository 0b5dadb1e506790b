WITH dated AS (
    SELECT user_id, amount, {{event_date}} AS event_date, min(event_date) OVER (PARTITION BY user_id) AS cohort_date
    FROM bronze_orders
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY cohort_date)
SELECT
    cohort_date,
    (event_date - cohort_date)::INTEGER AS days_since,
    count(DISTINCT user_id) AS buyers,
    cohort_size,
    count(DISTINCT user_id) / cohort_size AS retention,
    {{finite_revenue}} AS revenue
FROM dated JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_size
