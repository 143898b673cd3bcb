WITH listed AS (
    SELECT user_key, count(*) AS variants, min(segment) AS segment
    FROM (SELECT DISTINCT * FROM user_extracts WHERE extracted_at = (SELECT max(extracted_at) FROM user_extracts))
    GROUP BY user_key
), stored AS (
    SELECT * FROM user_history
    WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT
    coalesce(listed.user_key, stored.user_key) AS user_key,
    CASE
        WHEN variants > 1 THEN 'conflict'
        WHEN scd_id IS NULL THEN 'new'
        WHEN variants IS NULL THEN 'missing'
        WHEN listed.segment IS DISTINCT FROM stored.segment THEN 'changed'
        ELSE 'unchanged'
    END AS change,
    stored.segment AS old_segment,
    CASE WHEN variants = 1 THEN listed.segment END AS new_segment
FROM listed FULL JOIN stored ON listed.user_key IS NOT DISTINCT FROM stored.user_key
