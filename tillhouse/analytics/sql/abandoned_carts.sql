-- uses: timed_events
SELECT
    event_id, user_key, product_key, moment AS cart_ts, quantity,
    (product_key::HUGEINT * 10 * quantity)::DECIMAL(32, 1) AS list_value
FROM timed_events c
WHERE event_type = 'add_to_cart' AND user_key IS NOT NULL AND product_key IS NOT NULL
    AND moment <= TIMESTAMP '2024-03-11' - INTERVAL 24 HOURS
    AND NOT EXISTS (
        SELECT 1 FROM timed_events p
        WHERE p.event_type = 'purchase' AND p.user_key = c.user_key AND p.product_key = c.product_key
            AND p.event_ts BETWEEN c.event_ts AND c.event_ts + 86400000
    )
