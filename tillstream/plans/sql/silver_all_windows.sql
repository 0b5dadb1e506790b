WITH counted AS ({{decoded_orders}})
{{minute_windows}}
