-- uses: stg_events
SELECT
    d AS event_date,
    year(d)::INTEGER AS year,
    month(d)::INTEGER AS month,
    day(d)::INTEGER AS day,
    dayofweek(d)::INTEGER AS day_of_week,
    if(isodow(d) >= 6, 'Weekend', 'Weekday') AS day_type
FROM (SELECT DISTINCT event_date AS d FROM stg_events)
