SELECT row_number() OVER (ORDER BY window_start DESC, category NULLS LAST)::INTEGER AS position, *
FROM ({{backfilled_silver}})
