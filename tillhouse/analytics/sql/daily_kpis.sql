-- uses: shop_events
SELECT
    event_date AS date_key,
    if(isodow(event_date) >= 6, 'Weekend', 'Weekday') AS day_type,
    count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_key) AS users,
    count(DISTINCT user_key) FILTER (event_type = 'purchase') AS buyers,
    coalesce(sum(quantity) FILTER (event_type = 'purchase'), 0)::BIGINT AS units,
    sum(earned) AS revenue,
    buyers / nullif(users, 0) AS conversion
FROM shop_events
GROUP BY event_date
