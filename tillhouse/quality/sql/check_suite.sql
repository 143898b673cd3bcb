-- uses: fact_events, dim_product, dim_date
WITH checks(relation, column_name, check_name, accepted) AS (
    VALUES
        ('raw_events', 'event_id', 'unique', NULL),
        ('raw_events', 'event_id', 'not_null', NULL),
        ('fact_events', 'event_id', 'unique', NULL),
        ('fact_events', 'event_id', 'not_null', NULL),
        ('fact_events', 'event_type', 'accepted_values', ['page_view', 'add_to_cart', 'purchase']),
        ('dim_product', 'product_key', 'unique', NULL),
        ('dim_product', 'product_key', 'not_null', NULL),
        ('dim_product', 'category', 'accepted_values', ['Electronics', 'Apparel', 'Home', 'Toys']),
        ('dim_date', 'event_date', 'unique', NULL),
        ('dim_date', 'event_date', 'not_null', NULL),
        ('dim_date', 'day_type', 'accepted_values', ['Weekday', 'Weekend'])
), cells(relation, column_name, value) AS (
    SELECT 'raw_events', 'event_id', event_id FROM raw_events
    UNION ALL SELECT 'fact_events', 'event_id', event_id FROM fact_events
    UNION ALL SELECT 'fact_events', 'event_type', event_type FROM fact_events
    UNION ALL SELECT 'dim_product', 'product_key', product_key::VARCHAR FROM dim_product
    UNION ALL SELECT 'dim_product', 'category', category FROM dim_product
    UNION ALL SELECT 'dim_date', 'event_date', event_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_date', 'day_type', day_type FROM dim_date
)
SELECT
    relation,
    column_name,
    check_name,
    coalesce(sum(CASE
        WHEN check_name = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
        WHEN check_name = 'not_null' AND value IS NULL THEN n
        WHEN check_name = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM checks LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (relation, column_name)
GROUP BY relation, column_name, check_name
