coalesce(sum(amount) FILTER (NOT isnan(amount)), 0)
