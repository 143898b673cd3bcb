SELECT DISTINCT event_id, user_key, product_key, event_type, quantity, amount, event_ts
FROM event_batches
