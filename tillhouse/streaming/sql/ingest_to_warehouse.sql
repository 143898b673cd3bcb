-- uses: first_messages
SELECT
    event_id, user_key, product_key, moment::DATE AS date_key, event_type, quantity, amount, moment AS event_ts,
    if(
        product_key % 4 = 0,
        'Electronics',
        CASE product_key % 3 WHEN 0 THEN 'Apparel' WHEN 1 THEN 'Home' ELSE 'Toys' END
    ) AS category,
    (product_key::HUGEINT * 10)::DECIMAL(21, 1) AS price,
    if(isodow(moment) >= 6, 'Weekend', 'Weekday') AS day_type,
    if(user_key % 3 = 0, 'Premium', if(user_key % 2 = 0, 'Active', 'New')) AS segment
FROM first_messages
