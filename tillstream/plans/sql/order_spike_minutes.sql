WITH compared AS (
    SELECT *, coalesce(sum(orders) OVER (
        ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0) AS hour_before
    FROM ({{minute_totals}})
),
spikes AS (
    SELECT *, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run
    FROM compared
    WHERE orders >= 5 AND 60 * orders > 5 * hour_before
)
SELECT
    min(minute) AS spike_start,
    max(minute) + INTERVAL 1 MINUTE AS spike_end,
    sum(orders)::BIGINT AS orders,
    max(orders) AS peak_orders,
    sum(revenue) AS revenue,
    arg_min(hour_before, minute) / 60 AS baseline
FROM spikes
GROUP BY run
