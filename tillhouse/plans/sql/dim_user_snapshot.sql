-- uses: scd2_initial, utc_history
WITH accepted AS (
    SELECT * FROM scd2_initial u
    WHERE NOT EXISTS (
        SELECT 1 FROM utc_history h
        WHERE h.user_key IS NOT DISTINCT FROM u.user_key AND h.valid_to IS NULL AND h.valid_from >= u.valid_from
    )
), after_closing AS (
    SELECT h.* REPLACE (
        coalesce(h.valid_to, CASE WHEN h.segment IS DISTINCT FROM u.segment THEN u.valid_from END) AS valid_to
    )
    FROM utc_history h LEFT JOIN accepted u ON h.user_key IS NOT DISTINCT FROM u.user_key
)
SELECT * FROM after_closing
UNION ALL
SELECT * FROM accepted u
WHERE NOT EXISTS (
    SELECT 1 FROM after_closing h WHERE h.user_key IS NOT DISTINCT FROM u.user_key AND h.valid_to IS NULL
)
