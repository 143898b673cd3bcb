-- uses: timed_events, dim_product
SELECT
    e.*,
    date_trunc('week', event_date)::DATE AS week_start,
    category,
    if(event_type = 'purchase' AND isfinite(amount), amount, 0) AS earned
FROM timed_events e JOIN dim_product p ON e.product_key IS NOT DISTINCT FROM p.product_key
