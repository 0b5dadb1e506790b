-- The topic records whose value is one complete JSON object, with that value as text.
SELECT * FROM (SELECT *, try(decode(value)) AS payload FROM order_topic)
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
