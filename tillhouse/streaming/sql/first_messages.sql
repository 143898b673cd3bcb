-- uses: parsed_messages
SELECT *, CASE WHEN event_ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_ts) END AS moment
FROM parsed_messages
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, partition_no, log_offset) = 1
