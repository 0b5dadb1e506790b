SELECT
    versions.delivery AS version,
    count(order_id) AS total_orders,
    {{known_revenue}} AS total_revenue,
    avg(amount) FILTER (NOT isnan(amount)) AS avg_order_value,
    count(DISTINCT category) AS active_categories
FROM ({{deliveries}}) AS versions
LEFT JOIN ({{delivered_orders}}) AS delivered ON delivered.delivery <= versions.delivery
GROUP BY ALL
