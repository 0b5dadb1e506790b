SELECT
    * EXCLUDE (texts),
    texts[1] AS revenue_text,
    format('{:,}', total_orders) AS orders_text,
    replace(texts[2], ',', '') AS avg_text
FROM (
    SELECT *, list_transform([total_revenue, avg_order_value], {{dollar_text}}) AS texts
    FROM ({{headline_figures}})
)
