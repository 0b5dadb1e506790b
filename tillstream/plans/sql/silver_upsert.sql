WITH counted AS ({{punctual_orders}})
{{minute_windows}}
