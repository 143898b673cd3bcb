-- uses: timed_events
WITH marked AS (
    SELECT
        *,
        coalesce(event_ts - lag(event_ts) OVER in_order > 1800000, true) AS opens_visit,
        lag(product_key) OVER in_order AS last_product
    FROM timed_events
    WHERE event_type = 'page_view' AND user_key IS NOT NULL AND product_key IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_key ORDER BY event_ts, event_id)
), steps AS (
    SELECT *, count(*) FILTER (opens_visit) OVER (PARTITION BY user_key ORDER BY event_ts, event_id) AS visit
    FROM marked
    WHERE opens_visit OR product_key <> last_product
), paths AS (
    SELECT
        user_key,
        product_key AS product_1,
        lead(product_key) OVER in_visit AS product_2,
        lead(product_key, 2) OVER in_visit AS product_3
    FROM steps
    WINDOW in_visit AS (PARTITION BY user_key, visit ORDER BY event_ts, event_id)
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, product_1, product_2, product_3)::INTEGER AS place,
    product_1, product_2, product_3,
    count(*) AS occurrences,
    count(DISTINCT user_key) AS users
FROM paths
WHERE product_3 IS NOT NULL
GROUP BY product_1, product_2, product_3
QUALIFY place <= 100
