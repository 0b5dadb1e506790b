WITH sales AS (
    SELECT
        category,
        product,
        count(*) AS orders,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        round({{finite_revenue}}, 2) AS revenue
    FROM bronze_orders
    WHERE category IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    (row_number() OVER ranking)::INTEGER AS position,
    product, orders, units, revenue,
    CASE WHEN sum(revenue) OVER whole >= 0.005
        THEN sum(revenue) OVER ranking / sum(revenue) OVER whole
    END AS cumulative_share
FROM sales
WINDOW whole AS (PARTITION BY category), ranking AS (PARTITION BY category ORDER BY revenue DESC, product)
QUALIFY position <= 10
