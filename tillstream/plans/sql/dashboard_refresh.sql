SELECT 'kpi' AS panel, label, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({{headline_figures}}))
UNPIVOT INCLUDE NULLS (value FOR label IN (total_revenue, total_orders, avg_order_value, active_categories))
UNION ALL
SELECT 'category', category, {{known_revenue}} FROM bronze_orders WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'status', status, count(*) FROM bronze_orders WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'timeline', strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), total_revenue
FROM ({{revenue_timeline}})
