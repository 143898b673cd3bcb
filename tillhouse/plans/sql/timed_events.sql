SELECT *, epoch_ms(event_ts) AS moment, moment::DATE AS event_date
FROM raw_events
WHERE event_id IS NOT NULL AND event_ts BETWEEN -62135596800000 AND 253402300799999
