SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST)::INTEGER AS position
FROM (
    SELECT
        category,
        sum(total_revenue) AS total_revenue,
        sum(order_count)::BIGINT AS total_orders,
        avg(avg_order_value) AS avg_order_value
    FROM ({{backfilled_silver}})
    GROUP BY category
)
