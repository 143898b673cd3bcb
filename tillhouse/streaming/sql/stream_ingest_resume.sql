-- uses: stream_ingest
SELECT * FROM raw_events
UNION ALL
SELECT * FROM stream_ingest ANTI JOIN raw_events USING (event_id)
