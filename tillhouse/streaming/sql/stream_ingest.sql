-- uses: parsed_messages, first_messages
SELECT event_id, user_key, product_key, event_type, quantity, amount, event_ts FROM first_messages
UNION ALL
SELECT event_id, user_key, product_key, event_type, quantity, amount, event_ts FROM parsed_messages
WHERE event_id IS NULL
