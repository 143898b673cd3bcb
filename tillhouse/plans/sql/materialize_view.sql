-- uses: insert_if_absent
SELECT
    event_id, user_key, product_key, event_type, quantity, amount,
    CASE WHEN event_ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_ts) END AS event_timestamp,
    event_timestamp::DATE AS event_date
FROM insert_if_absent
