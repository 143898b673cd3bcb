SELECT
    k AS product_key,
    format('PROD-{}', k) AS product_id,
    format('Product {}', k) AS product_name,
    if(k % 4 = 0, 'Electronics', CASE k % 3 WHEN 0 THEN 'Apparel' WHEN 1 THEN 'Home' ELSE 'Toys' END) AS category,
    (k::HUGEINT * 10)::DECIMAL(21, 1) AS price
FROM (SELECT DISTINCT product_key AS k FROM raw_events)
