SELECT
    grouping(event_date, category, status)::INTEGER AS rolled_up,
    event_date,
    category,
    status,
    count(*) AS orders,
    count(DISTINCT user_id) AS buyers,
    {{finite_revenue}} AS total_revenue,
    avg(amount) FILTER (isfinite(amount)) AS avg_order_value
FROM (SELECT *, {{event_date}} AS event_date FROM bronze_orders)
GROUP BY CUBE (event_date, category, status)
HAVING count(*) > 0
