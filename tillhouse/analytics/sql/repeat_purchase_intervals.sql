-- uses: timed_events
WITH gaps AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_key ORDER BY event_date) AS gap
    FROM (SELECT DISTINCT user_key, event_date FROM timed_events WHERE event_type = 'purchase' AND user_key IS NOT NULL)
)
SELECT
    user_key,
    count(*) AS purchase_days,
    min(event_date) AS first_date,
    max(event_date) AS last_date,
    avg(gap) AS mean_gap,
    median(gap) AS median_gap,
    max(gap)::INTEGER AS max_gap
FROM gaps
GROUP BY user_key
HAVING count(*) > 1
