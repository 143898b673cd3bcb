-- uses: dim_product
WITH identified AS (
    SELECT *, bool_or(event_type = 'purchase') OVER (PARTITION BY product_key, user_key) AS bought
    FROM raw_events
    WHERE event_id IS NOT NULL
)
SELECT
    product_key,
    category,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_key) FILTER (event_type = 'page_view') AS viewers,
    count(DISTINCT user_key) FILTER (event_type = 'page_view' AND bought) AS converted_viewers,
    converted_viewers / nullif(viewers, 0) AS conversion,
    sum(if(event_type = 'purchase' AND isfinite(amount), amount, 0)) AS revenue
FROM identified JOIN dim_product USING (product_key)
GROUP BY product_key, category
