-- uses: dim_user
SELECT
    *,
    md5(concat(user_key, '|2024-03-11 00:00:00.000000')) AS scd_id,
    TIMESTAMP '2024-03-11' AS updated_at,
    TIMESTAMP '2024-03-11' AS valid_from,
    NULL::TIMESTAMP AS valid_to
FROM dim_user
