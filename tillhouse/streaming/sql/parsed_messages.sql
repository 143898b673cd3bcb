-- uses: message_objects
SELECT
    partition_no,
    log_offset,
    appended_at,
    j ->> 'event_id' AS event_id,
    CASE WHEN json_type(j, 'user_key') LIKE '%BIGINT' THEN try((j ->> 'user_key')::BIGINT) END AS user_key,
    CASE WHEN json_type(j, 'product_key') LIKE '%BIGINT' THEN try((j ->> 'product_key')::BIGINT) END AS product_key,
    j ->> 'event_type' AS event_type,
    CASE WHEN json_type(j, 'quantity') LIKE '%BIGINT' THEN try((j ->> 'quantity')::INTEGER) END AS quantity,
    CASE WHEN json_type(j, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> 'amount')::DOUBLE END AS amount,
    CASE WHEN json_type(j, 'event_ts') LIKE '%BIGINT' THEN try((j ->> 'event_ts')::BIGINT) END AS event_ts
FROM message_objects
