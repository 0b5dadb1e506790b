SELECT window_start, coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0) AS total_revenue
FROM ({{backfilled_silver}})
GROUP BY window_start
