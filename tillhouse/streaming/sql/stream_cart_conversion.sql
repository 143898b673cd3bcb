-- uses: first_messages
WITH usable AS (
    SELECT * FROM first_messages WHERE user_key IS NOT NULL AND product_key IS NOT NULL AND moment IS NOT NULL
)
SELECT
    c.event_id AS cart_id,
    c.user_key,
    c.product_key,
    c.moment AS cart_ts,
    p.event_id AS purchase_id,
    p.event_ts - c.event_ts AS lag_ms
FROM usable c
LEFT JOIN (SELECT * FROM usable WHERE event_type = 'purchase') p
    ON p.user_key = c.user_key
    AND p.product_key = c.product_key
    AND p.event_ts BETWEEN c.event_ts AND c.event_ts + 3600000
WHERE c.event_type = 'add_to_cart'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_ts, p.event_id) = 1
