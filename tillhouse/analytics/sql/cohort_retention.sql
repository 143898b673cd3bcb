-- uses: shop_events
WITH members AS (
    SELECT user_key, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_users
    FROM shop_events
    WHERE user_key IS NOT NULL
    GROUP BY user_key
)
SELECT
    cohort_week,
    ((week_start - cohort_week) // 7)::INTEGER AS week_no,
    cohort_users,
    count(DISTINCT user_key) AS active_users,
    active_users / cohort_users AS retention,
    sum(earned) AS revenue
FROM shop_events JOIN members USING (user_key)
GROUP BY cohort_week, week_no, cohort_users
