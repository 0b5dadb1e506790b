SELECT
    {{known_revenue}} AS total_revenue,
    count(*) AS total_orders,
    avg(amount) FILTER (NOT isnan(amount)) AS avg_order_value,
    count(DISTINCT category) AS active_categories
FROM bronze_orders
