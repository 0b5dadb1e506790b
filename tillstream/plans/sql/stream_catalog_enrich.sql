SELECT
    order_id,
    sent.product,
    amount,
    event_time,
    sent.category AS sent_category,
    listing.product IS NOT NULL AS listed,
    coalesce(listing.category, sent.category) AS category,
    CASE WHEN NOT isnan(amount) THEN amount BETWEEN min_amount AND max_amount END AS in_range
FROM ({{decoded_orders}}) AS sent
LEFT JOIN product_catalog AS listing ON listing.product = sent.product
LEFT JOIN category_prices AS prices ON prices.category = coalesce(listing.category, sent.category)
