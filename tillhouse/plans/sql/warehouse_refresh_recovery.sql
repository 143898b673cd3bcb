-- uses: stg_events, materialize_view
WITH held AS (
    SELECT 1 AS run_no, * FROM stg_events WHERE event_id IS NOT NULL
    UNION ALL SELECT 2, * FROM (FROM materialize_view EXCEPT ALL FROM stg_events WHERE event_id IS NULL)
    UNION ALL SELECT 3, * FROM materialize_view WHERE event_id IS NOT NULL
), runs AS (
    SELECT
        run_no,
        EXISTS (SELECT 1 FROM held WHERE held.run_no = r.run_no AND event_id IS NULL) AS blocked
    FROM (VALUES (1), (2), (3)) r(run_no)
), built_from AS (
    SELECT runs.run_no, held.* EXCLUDE (run_no)
    FROM runs JOIN held ON held.run_no = runs.run_no - blocked::INTEGER
), members AS (
    SELECT run_no, 'raw_events' AS relation FROM held
    UNION ALL SELECT run_no, 'fact_events' FROM built_from
    UNION ALL SELECT run_no, 'dim_product' FROM built_from GROUP BY run_no, product_key
    UNION ALL SELECT run_no, 'dim_date' FROM built_from GROUP BY run_no, event_date
    UNION ALL SELECT run_no, 'dim_user_snapshot' FROM built_from GROUP BY run_no, user_key
), cells AS (
    SELECT *, unnest(['raw_events', 'fact_events', 'dim_product', 'dim_date', 'dim_user_snapshot']) AS relation
    FROM runs
)
SELECT run_no, relation, if(blocked, 'fail', 'pass') AS gate, count(members.relation) AS row_count
FROM cells LEFT JOIN members USING (run_no, relation)
GROUP BY ALL
