-- The closed windows of the orders that four-hour deliveries bring in time.
WITH counted AS ({{punctual_orders}})
FROM ({{minute_windows}})
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM counted)
