-- uses: basket_items, products_bought_together
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM products_bought_together
    WHERE baskets * 50 >= baskets_a + baskets_b - baskets
), reached AS (
    SELECT DISTINCT product_key, product_key AS member FROM basket_items
    UNION
    SELECT product_key, other FROM reached JOIN links ON one = member
)
SELECT product_key, min(member) AS group_key, count(*) AS group_size
FROM reached
GROUP BY product_key
