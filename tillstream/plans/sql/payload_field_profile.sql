SELECT
    field,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM ({{payload_objects}})) AS share,
    min(record_time) AS first_seen,
    max(record_time) AS last_seen,
    field IN ('order_id', 'user_id', 'product', 'category', 'amount', 'quantity', 'status', 'timestamp') AS declared
FROM ({{payload_members}})
GROUP BY field, json_type
