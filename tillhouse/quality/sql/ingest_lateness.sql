-- uses: parsed_messages
WITH delays AS (
    SELECT appended_at::DATE AS append_date, floor(epoch_us(appended_at) / 1000)::BIGINT - event_ts AS delay
    FROM parsed_messages
    WHERE event_ts BETWEEN -62135596800000 AND 253402300799999
)
SELECT
    append_date,
    count(*) AS messages,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600000) AS late,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_ms,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(delay) AS max_ms
FROM delays
GROUP BY append_date
