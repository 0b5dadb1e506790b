SELECT
    order_id, category, amount, event_time, kafka_ingest_time, window_end,
    date_trunc('millisecond', horizon) - INTERVAL 2 MINUTE AS watermark
FROM ({{orders_with_horizon}})
WHERE window_end + INTERVAL 2 MINUTE <= horizon
