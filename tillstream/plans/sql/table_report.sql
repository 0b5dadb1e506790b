SELECT
    section, position, window_start, window_end, category, total_revenue, orders,
    avg_order_value, max_order_value, total_units_sold
FROM (
    SELECT 'bronze_count' AS section, 1 AS position, count(*) AS orders FROM bronze_orders
    UNION ALL BY NAME
    SELECT 'category_rollup' AS section, total_orders AS orders, * FROM ({{category_rollup}})
    UNION ALL BY NAME
    SELECT 'latest_windows' AS section, order_count AS orders, *
    FROM ({{windows_newest_first}})
    WHERE position <= 20
)
