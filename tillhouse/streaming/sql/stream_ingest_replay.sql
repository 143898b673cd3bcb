-- uses: stream_ingest, stream_ingest_resume
SELECT * FROM stream_ingest_resume
UNION ALL
SELECT * FROM stream_ingest WHERE event_id IS NULL
