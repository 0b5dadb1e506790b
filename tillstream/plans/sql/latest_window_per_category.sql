FROM ({{backfilled_silver}})
QUALIFY window_start = max(window_start) OVER (PARTITION BY category)
