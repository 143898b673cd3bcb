-- uses: stream_ingest_resume
SELECT *, CASE WHEN event_ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_ts) END AS moment
FROM stream_ingest_resume
WHERE event_id IS NOT NULL
