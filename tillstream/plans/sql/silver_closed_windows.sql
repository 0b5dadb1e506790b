WITH counted AS ({{decoded_orders}})
FROM ({{minute_windows}})
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM counted)
