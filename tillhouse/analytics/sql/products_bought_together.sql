-- uses: basket_items
SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS baskets,
    a.product_baskets AS baskets_a,
    b.product_baskets AS baskets_b,
    baskets / baskets_a AS confidence,
    baskets * (SELECT count(DISTINCT (user_key, event_date)) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM basket_items a JOIN basket_items b USING (user_key, event_date)
WHERE a.product_key < b.product_key
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) >= 2
