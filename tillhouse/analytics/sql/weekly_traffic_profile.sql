-- uses: shop_events
WITH hours AS (
    SELECT (i // 24)::INTEGER AS day_of_week, (i % 24)::INTEGER AS hour_of_day FROM range(168) t(i)
), totals AS (
    SELECT
        day_of_week,
        hour_of_day,
        if(day_of_week BETWEEN 1 AND 5, 'Weekday', 'Weekend') AS day_type,
        count(event_id) AS events,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        coalesce(sum(earned), 0) AS revenue,
        (SELECT count(DISTINCT event_date) FROM shop_events WHERE dayofweek(event_date) = day_of_week) AS days
    FROM hours LEFT JOIN shop_events ON dayofweek(moment) = day_of_week AND hour(moment) = hour_of_day
    GROUP BY day_of_week, hour_of_day
)
SELECT *, events / nullif(days, 0) AS events_per_day
FROM totals
