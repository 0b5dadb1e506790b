coalesce(sum(amount) FILTER (isfinite(amount)), 0)
