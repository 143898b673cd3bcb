-- uses: first_messages
WITH windowed AS (
    SELECT product_key, time_bucket(INTERVAL 15 MINUTES, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM first_messages
    WHERE event_type = 'page_view' AND product_key IS NOT NULL AND appended_at <= moment + INTERVAL 1 HOUR
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_key)::INTEGER AS place,
    product_key,
    count(*) AS views
FROM windowed
GROUP BY window_start, product_key
QUALIFY place <= 3
