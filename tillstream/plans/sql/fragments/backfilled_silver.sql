WITH counted AS (FROM bronze_orders)
{{minute_windows}}
