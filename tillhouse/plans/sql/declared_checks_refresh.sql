-- uses: warehouse_refresh, stg_events, fact_events, dim_user_snapshot
WITH further (relation, column_name, action, n) AS (
    SELECT 'fact_events', 'user_key', 'not_null', count(*) FROM fact_events WHERE user_key IS NULL
    UNION ALL
    SELECT 'fact_events', 'quantity', 'accepted_values', count(DISTINCT quantity)
    FROM fact_events WHERE quantity NOT BETWEEN 0 AND 5
    UNION ALL
    SELECT 'dim_user_snapshot', 'scd_id', 'unique', count(*)
    FROM (SELECT scd_id FROM dim_user_snapshot GROUP BY scd_id HAVING count(scd_id) > 1)
    UNION ALL
    SELECT 'dim_user_snapshot', 'segment', 'accepted_values', count(DISTINCT segment)
    FROM dim_user_snapshot WHERE segment NOT IN ('New', 'Active', 'Premium')
    UNION ALL
    SELECT 'stg_events', 'event_date', 'not_null', count(*) FROM stg_events WHERE event_date IS NULL
), steps AS (
    SELECT * FROM warehouse_refresh
    UNION ALL
    SELECT relation, column_name, action, if(n = 0, 'pass', 'fail'), n FROM further
), runs AS (
    SELECT 1 AS run_no, * FROM steps WHERE relation <> 'stg_events' OR action = 'build'
    UNION ALL
    SELECT 2, * FROM steps
), gated AS (
    SELECT
        *,
        relation <> 'raw_events' AND bool_or(relation = 'raw_events' AND status = 'fail') OVER run
            OR relation IN ('fact_events', 'dim_product', 'dim_date')
                AND bool_or(relation = 'stg_events' AND status = 'fail') OVER run AS skipped
    FROM runs
    WINDOW run AS (PARTITION BY run_no)
)
SELECT run_no, relation, column_name, action, if(skipped, 'skipped', status) AS status, if(skipped, NULL, n) AS n
FROM gated
