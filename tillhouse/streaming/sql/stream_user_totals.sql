-- uses: resumed_events
SELECT
    user_key,
    min(moment) AS first_ts,
    max(moment) AS last_ts,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(if(event_type = 'purchase' AND isfinite(amount), amount, 0)) AS revenue,
    last(event_type ORDER BY moment, event_id) AS last_event_type
FROM resumed_events
WHERE user_key IS NOT NULL AND moment IS NOT NULL
GROUP BY user_key
