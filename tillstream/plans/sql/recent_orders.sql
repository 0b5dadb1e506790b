SELECT
    row_number() OVER (
        ORDER BY event_time DESC NULLS LAST, order_id, product, category, amount, quantity, status
    )::INTEGER AS position,
    order_id, product, category, amount, quantity, status, event_time
FROM bronze_orders
QUALIFY position <= 20
