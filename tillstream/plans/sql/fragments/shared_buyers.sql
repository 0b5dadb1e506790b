-- Every two products with a common buyer.
WITH purchases AS ({{purchases}}),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS buyers FROM purchases)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS shared_buyers,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b
FROM counted AS a JOIN counted AS b ON a.user_id = b.user_id AND a.product < b.product
GROUP BY ALL
