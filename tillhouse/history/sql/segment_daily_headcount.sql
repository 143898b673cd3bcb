-- uses: utc_history
WITH days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM utc_history
), in_force AS (
    SELECT midnight, segment
    FROM days JOIN utc_history ON valid_from <= midnight AND coalesce(valid_to, 'infinity') > midnight
    WHERE user_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY midnight, user_key ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT midnight::DATE AS as_of_date, segment, count(*) AS users
FROM in_force
GROUP BY ALL
