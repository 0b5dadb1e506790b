SELECT *, row_number() OVER (ORDER BY total_revenue, category)::INTEGER AS position
FROM (
    SELECT category, {{known_revenue}} AS total_revenue
    FROM bronze_orders
    WHERE category IS NOT NULL
    GROUP BY category
)
