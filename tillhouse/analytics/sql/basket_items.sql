-- uses: timed_events
SELECT *, count(*) OVER (PARTITION BY product_key) AS product_baskets
FROM (
    SELECT DISTINCT user_key, event_date, product_key
    FROM timed_events
    WHERE event_type = 'purchase' AND user_key IS NOT NULL AND product_key IS NOT NULL
)
