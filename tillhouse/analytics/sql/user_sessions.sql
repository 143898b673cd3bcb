-- uses: shop_events
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_key ORDER BY event_ts) > 1800000 AS after_pause
    FROM shop_events
    WHERE user_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_key ORDER BY event_ts) AS session_no FROM marked
)
SELECT
    user_key,
    min(moment) AS session_start,
    max(moment) AS session_end,
    count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned) AS revenue,
    count(DISTINCT product_key) AS products
FROM numbered
GROUP BY user_key, session_no
