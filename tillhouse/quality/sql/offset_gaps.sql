-- uses: stream_source
SELECT
    partition_no,
    lag(log_offset) OVER by_offset + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_count,
    lag(appended_at) OVER by_offset AS before_at,
    appended_at AS after_at
FROM stream_source
WINDOW by_offset AS (PARTITION BY partition_no ORDER BY log_offset)
QUALIFY missing_count > 0
