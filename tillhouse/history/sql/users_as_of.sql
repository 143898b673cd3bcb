-- uses: utc_history
SELECT * EXCLUDE (updated_at)
FROM utc_history
WHERE user_key IS NOT NULL
    AND valid_from <= TIMESTAMP '2024-02-15'
    AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-02-15')
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY valid_from DESC, scd_id DESC) = 1
