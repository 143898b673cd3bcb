WITH products AS (
    SELECT product_key, sum(amount) AS revenue
    FROM raw_events
    WHERE event_id IS NOT NULL AND product_key IS NOT NULL AND event_type = 'purchase' AND isfinite(amount)
    GROUP BY product_key
    HAVING round(sum(amount), 2) > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY round(revenue, 2) DESC, product_key)
)
SELECT
    product_key,
    revenue,
    place,
    so_far / overall AS cumulative_share,
    CASE WHEN (so_far - revenue) / overall < 0.8 THEN 'A' WHEN (so_far - revenue) / overall < 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
