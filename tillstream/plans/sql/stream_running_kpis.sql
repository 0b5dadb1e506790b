SELECT
    category,
    status,
    count(*) AS orders,
    {{known_revenue}} AS total_revenue,
    avg(amount) FILTER (NOT isnan(amount)) AS avg_order_value,
    coalesce(sum(quantity), 0)::BIGINT AS total_units,
    max(event_time) AS last_event_time
FROM ({{decoded_orders}})
GROUP BY ALL
