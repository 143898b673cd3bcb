-- uses: first_write_wins
SELECT event_id, user_key, product_key, event_type, quantity, amount, event_ts
FROM first_write_wins
