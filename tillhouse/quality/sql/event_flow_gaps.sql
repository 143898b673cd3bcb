-- uses: timed_events
SELECT
    lag(moment) OVER (ORDER BY moment) AS gap_start,
    moment AS gap_end,
    event_ts - lag(event_ts) OVER (ORDER BY moment) AS gap_ms
FROM timed_events
QUALIFY gap_ms > 3600000
