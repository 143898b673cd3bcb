-- uses: stg_events
SELECT DISTINCT user_key, product_key, event_date
FROM stg_events
