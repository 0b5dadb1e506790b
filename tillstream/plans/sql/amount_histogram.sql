WITH amounts AS (SELECT category, amount FROM bronze_orders WHERE isfinite(amount) AND category IS NOT NULL),
widths AS (
    SELECT digit * pow(10, power) AS width
    FROM unnest([1, 2, 5]) AS digits (digit), range(20) AS powers (power)
),
chosen AS (
    SELECT min(width) AS width
    FROM widths, (SELECT min(amount) AS low, max(amount) AS high FROM amounts)
    WHERE floor(high / width) - floor(low / width) + 1 <= 30
)
SELECT
    category,
    floor(amount / width) * width AS bin_start,
    (floor(amount / width) + 1) * width AS bin_end,
    count(*) AS orders
FROM amounts, chosen
GROUP BY ALL
