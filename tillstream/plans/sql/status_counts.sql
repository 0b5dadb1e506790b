SELECT
    status,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, status)::INTEGER AS position
FROM bronze_orders
WHERE status IS NOT NULL
GROUP BY status
