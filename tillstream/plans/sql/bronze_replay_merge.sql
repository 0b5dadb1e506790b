WITH kept AS (FROM bronze_orders), replayed AS ({{decoded_orders}})
{{missing_events}}
