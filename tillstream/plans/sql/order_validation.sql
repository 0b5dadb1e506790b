WITH counts AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (order_id = '') AS empty_order_id,
        count(*) FILTER (user_id IS NULL OR user_id = '') AS no_user,
        count(*) FILTER (event_time IS NULL) AS no_event_time,
        count(*) FILTER (prices.category IS NULL) AS unknown_category,
        count(*) FILTER (listing.product IS NULL) AS unknown_product,
        count(*) FILTER (sent.category <> listing.category) AS wrong_category,
        count(*) FILTER (
            amount IS NULL OR NOT isfinite(amount) OR amount < min_amount OR amount > max_amount
        ) AS bad_amount,
        count(*) FILTER (quantity IS NULL OR quantity NOT BETWEEN 1 AND 5) AS bad_quantity,
        count(*) FILTER (status IS NULL OR status NOT IN ('pending', 'confirmed', 'shipped')) AS bad_status
    FROM bronze_orders AS sent
    LEFT JOIN product_catalog AS listing ON listing.product = sent.product
    LEFT JOIN category_prices AS prices ON prices.category = sent.category
)
SELECT rule, violations, violations / nullif(checked, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
