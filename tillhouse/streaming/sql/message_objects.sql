-- uses: stream_source
WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) END AS document
    FROM stream_source
)
SELECT partition_no, log_offset, appended_at, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS j
FROM documents
