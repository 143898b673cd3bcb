-- uses: stream_ingest_resume
WITH erased AS (
    SELECT user_key FROM user_history
    EXCEPT
    SELECT user_key FROM user_extracts WHERE extracted_at = (SELECT max(extracted_at) FROM user_extracts)
), facts AS (
    SELECT DISTINCT * REPLACE (if(event_ts BETWEEN -62135596800000 AND 253402300799999, event_ts, NULL) AS event_ts)
    FROM stream_ingest_resume
), stored AS (
    SELECT user_key, 'raw' AS origin FROM stream_ingest_resume
    UNION ALL SELECT user_key, 'fact' FROM facts
    UNION ALL SELECT user_key, 'history' FROM user_history
)
SELECT
    user_key,
    count(*) FILTER (origin = 'raw') AS raw_rows,
    count(*) FILTER (origin = 'fact') AS fact_rows,
    count(*) FILTER (origin = 'history') AS versions
FROM stored ANTI JOIN erased USING (user_key)
GROUP BY user_key
