    sum(amount) AS total_revenue,
    count(*) AS order_count,
    avg(amount) AS avg_order_value,
    max(amount) AS max_order_value,
    sum(quantity)::BIGINT AS total_units_sold
