-- uses: shop_events
SELECT
    week_start,
    category,
    row_number() OVER (PARTITION BY week_start, category ORDER BY round(sum(earned), 2) DESC, product_key)::INTEGER
        AS place,
    product_key,
    count(*) AS purchases,
    sum(earned) AS revenue
FROM shop_events
WHERE event_type = 'purchase' AND product_key IS NOT NULL
GROUP BY week_start, category, product_key
QUALIFY place <= 5
