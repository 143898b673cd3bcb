-- uses: stream_source, message_objects
SELECT
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN try(decode(payload)) IS NULL THEN 'not_utf8'
        WHEN NOT regexp_matches(try(decode(payload)), '^[ \t\r\n]*\{') THEN 'not_an_object'
        WHEN j IS NULL THEN 'broken_object'
        WHEN json_type(j, 'event_id') = 'NULL' THEN 'null_id'
        ELSE 'no_id_field'
    END AS reason,
    count(*) AS messages,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM stream_source JOIN message_objects USING (partition_no, log_offset, appended_at)
WHERE (j ->> 'event_id') IS NULL
GROUP BY reason
