-- uses: timed_events
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_key ORDER BY event_ts RANGE 59999 PRECEDING) AS rate
    FROM timed_events
    WHERE user_key IS NOT NULL
)
SELECT user_key, event_date AS date_key, count(*) AS burst_events, max(rate) AS peak_rate, min(moment) AS first_burst_ts
FROM rated
WHERE rate >= 20
GROUP BY ALL
