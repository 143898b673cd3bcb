-- uses: timed_events, utc_history
SELECT
    user_key,
    EXISTS (SELECT 1 FROM utc_history h WHERE h.user_key = e.user_key) AS in_history,
    count(*) AS uncovered_events,
    min(moment) AS first_ts,
    max(moment) AS last_ts
FROM timed_events e
WHERE user_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM utc_history h
    WHERE h.user_key = e.user_key AND valid_from <= moment AND (valid_to IS NULL OR valid_to > moment)
)
GROUP BY user_key
