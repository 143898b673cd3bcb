-- uses: resumed_events
SELECT
    moment::DATE AS date_key,
    if(
        product_key % 4 = 0,
        'Electronics',
        CASE product_key % 3 WHEN 0 THEN 'Apparel' WHEN 1 THEN 'Home' ELSE 'Toys' END
    ) AS category,
    if(isodow(moment) >= 6, 'Weekend', 'Weekday') AS day_type,
    count(*) AS events,
    count(DISTINCT product_key) AS products,
    sum(if(event_type = 'purchase' AND isfinite(amount), amount, 0)) AS revenue
FROM resumed_events
GROUP BY ALL
