WITH events AS (
    FROM (FROM bronze_orders UNION ALL BY NAME FROM ({{decoded_orders}}))
    WHERE order_id <> '' AND status IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY kafka_ingest_time DESC, status DESC) = 1
),
changes AS (FROM events QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY event_time))
SELECT
    order_id,
    event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time) AS valid_to,
    status
FROM changes
