-- uses: check_suite, fact_events, dim_product, dim_date, dim_user_snapshot
WITH steps AS (
    SELECT relation, column_name, check_name AS action, status, failures AS n FROM check_suite
    UNION ALL SELECT 'stg_events', '', 'build', 'success', count(*) FROM raw_events
    UNION ALL SELECT 'fact_events', '', 'build', 'success', count(*) FROM fact_events
    UNION ALL SELECT 'dim_product', '', 'build', 'success', count(*) FROM dim_product
    UNION ALL SELECT 'dim_date', '', 'build', 'success', count(*) FROM dim_date
    UNION ALL SELECT 'dim_user_snapshot', '', 'build', 'success', count(*) FROM dim_user_snapshot
), gated AS (
    SELECT *, relation <> 'raw_events' AND bool_or(relation = 'raw_events' AND status = 'fail') OVER () AS skipped
    FROM steps
)
SELECT relation, column_name, action, if(skipped, 'skipped', status) AS status, if(skipped, NULL, n) AS n
FROM gated
