-- uses: first_write_wins
SELECT * FROM raw_events
UNION ALL
SELECT event_id, user_key, product_key, event_type, quantity, amount, event_ts
FROM first_write_wins ANTI JOIN raw_events USING (event_id)
