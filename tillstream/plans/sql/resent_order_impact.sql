WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, user_id, product, category, amount, quantity, status, timestamp
    ) = 1 AS is_first
    FROM bronze_orders
)
SELECT
    category,
    count(*) AS row_count,
    count(*) FILTER (is_first) AS event_count,
    count(DISTINCT order_id) AS order_ids,
    {{finite_revenue}} AS reported_revenue,
    coalesce(sum(amount) FILTER (isfinite(amount) AND is_first), 0) AS deduplicated_revenue
FROM numbered
GROUP BY category
