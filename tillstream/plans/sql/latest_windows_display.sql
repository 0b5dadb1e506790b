SELECT * EXCLUDE (texts)
    REPLACE (texts[1] AS total_revenue, texts[2] AS avg_order_value, texts[3] AS max_order_value)
FROM (
    SELECT *, list_transform([total_revenue, avg_order_value, max_order_value], {{dollar_text}}) AS texts
    FROM ({{windows_newest_first}})
    WHERE position <= 30
)
