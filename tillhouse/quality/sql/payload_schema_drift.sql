-- uses: message_objects
SELECT
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen,
    field.key IN ('event_id', 'user_key', 'product_key', 'event_type', 'quantity', 'amount', 'event_ts') AS declared
FROM message_objects, json_each(j) AS field
GROUP BY ALL
