WITH named AS (FROM ({{decoded_orders}}) WHERE product IS NOT NULL),
sales AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
        product,
        count(*) AS orders,
        {{finite_revenue}} AS revenue
    FROM named
    WHERE window_start + INTERVAL 12 MINUTE <= (SELECT max(event_time) FROM named)
    GROUP BY ALL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY orders DESC, product)::INTEGER AS position,
    product,
    orders,
    revenue
FROM sales
QUALIFY position <= 3
