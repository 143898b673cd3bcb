SELECT DISTINCT
    event_id, user_key, product_key, moment::DATE AS date_key, event_type, quantity, amount, moment AS event_ts
FROM (
    SELECT *, CASE WHEN event_ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_ts) END AS moment
    FROM raw_events
)
