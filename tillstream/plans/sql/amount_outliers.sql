WITH amounts AS (FROM bronze_orders WHERE isfinite(amount) AND category IS NOT NULL),
quartiles AS (
    SELECT
        category,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM amounts
    GROUP BY category
)
SELECT order_id, category, amount, event_time, q1, q3, if(amount < q1, 'low', 'high') AS side
FROM amounts JOIN quartiles USING (category)
WHERE amount < q1 - 3 * (q3 - q1) - 0.005 OR amount > q3 + 3 * (q3 - q1) + 0.005
