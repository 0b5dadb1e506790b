-- Decoded orders with the number of their four-hour delivery.
SELECT decoded.*, delivery
FROM ({{decoded_orders}}) AS decoded
JOIN ({{deliveries}}) ON block = time_bucket(INTERVAL 4 HOUR, kafka_ingest_time)
