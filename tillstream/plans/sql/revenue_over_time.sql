{{revenue_timeline}}
ORDER BY window_start
