-- uses: timed_events
WITH active AS (
    SELECT user_key, event_date, min(event_date) OVER (PARTITION BY user_key) AS first_date
    FROM (SELECT DISTINCT user_key, event_date FROM timed_events WHERE user_key IS NOT NULL)
)
SELECT
    date_key,
    count(DISTINCT user_key) FILTER (first_date = date_key) AS new_users,
    count(DISTINCT user_key) FILTER (event_date = date_key) AS users_1d,
    count(DISTINCT user_key) FILTER (event_date > date_key - 7) AS users_7d,
    count(DISTINCT user_key) AS users_30d
FROM (SELECT DISTINCT event_date AS date_key FROM active)
JOIN active ON event_date BETWEEN date_key - 29 AND date_key
GROUP BY date_key
