SELECT
    user_key,
    make_timestamp(epoch_us(extracted_at)) AS run_at,
    if(variants > 1, 'conflicting_rows', 'not_after_open_version') AS reason
FROM (SELECT user_key, extracted_at, count(*) AS variants FROM (SELECT DISTINCT * FROM user_extracts) GROUP BY ALL) e
WHERE variants > 1 OR EXISTS (
    SELECT 1 FROM user_history h
    WHERE h.user_key IS NOT DISTINCT FROM e.user_key AND valid_to IS NULL AND valid_from >= extracted_at
)
