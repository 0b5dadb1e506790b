WITH RECURSIVE moves AS MATERIALIZED (
    SELECT lag(product) OVER (PARTITION BY user_id ORDER BY event_time, product) AS origin, product
    FROM bronze_orders
    WHERE user_id IS NOT NULL AND product IS NOT NULL AND event_time IS NOT NULL
),
nodes AS MATERIALIZED (
    SELECT product, count(*) FILTER (origin <> product) AS in_weight, count(*) OVER () AS size
    FROM moves
    GROUP BY product
),
edges AS MATERIALIZED (
    SELECT origin, product, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM moves
    WHERE origin <> product
    GROUP BY origin, product
),
ranks AS (
    SELECT 0 AS step, product, 1 / size AS score FROM nodes
    UNION ALL
    SELECT step + 1, nodes.product, 0.15 / size + 0.85 * (coalesce(received, 0) + stranded / size)
    FROM nodes
    LEFT JOIN (
        SELECT edges.product, sum(score * share) AS received
        FROM ranks JOIN edges ON origin = ranks.product
        GROUP BY edges.product
    ) USING (product)
    JOIN (
        SELECT step, coalesce(sum(score) FILTER (product NOT IN (SELECT origin FROM edges)), 0) AS stranded
        FROM ranks
        GROUP BY step
    ) ON step < 20
)
SELECT product, in_weight, score FROM ranks JOIN nodes USING (product) WHERE step = 20
