-- uses: shop_events
WITH entered AS (
    SELECT user_key, product_key, category, min(week_start) AS week_start, min(event_ts) AS view_ms
    FROM shop_events
    WHERE event_type = 'page_view' AND user_key IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
), with_cart AS (
    SELECT *, (
        SELECT min(event_ts) FROM shop_events e
        WHERE e.user_key = p.user_key AND e.product_key = p.product_key AND event_type = 'add_to_cart'
            AND event_ts BETWEEN view_ms AND view_ms + 604800000
    ) AS cart_ms
    FROM entered p
), with_purchase AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shop_events e
        WHERE e.user_key = p.user_key AND e.product_key = p.product_key AND event_type = 'purchase'
            AND event_ts BETWEEN cart_ms AND view_ms + 604800000
    ) AS bought
    FROM with_cart p
)
SELECT
    week_start,
    category,
    count(*) AS viewed,
    count(cart_ms) AS carted,
    count(*) FILTER (bought) AS purchased,
    purchased / viewed AS conversion
FROM with_purchase
GROUP BY week_start, category
