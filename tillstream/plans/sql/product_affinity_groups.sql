WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product, unnest([product_b, product_a]) AS neighbour
    FROM ({{shared_buyers}})
    WHERE shared_buyers >= 3 AND shared_buyers * 10 >= buyers_a + buyers_b - shared_buyers
),
reached AS (
    SELECT DISTINCT product, product AS relative FROM ({{purchases}})
    UNION
    SELECT reached.product, neighbour FROM reached JOIN links ON links.product = reached.relative
)
SELECT product, min(relative) AS group_id, count(*) AS group_size
FROM reached
GROUP BY product
