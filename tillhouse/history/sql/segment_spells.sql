-- uses: utc_history
WITH instants AS (
    SELECT DISTINCT user_key, unnest([valid_from, valid_to]) AS since FROM utc_history WHERE user_key IS NOT NULL
), states AS (
    SELECT i.user_key, since, CASE WHEN scd_id IS NOT NULL THEN [segment] END AS stay
    FROM instants i
    LEFT JOIN utc_history h
        ON h.user_key = i.user_key AND valid_from <= since AND coalesce(valid_to, 'infinity') > since
    WHERE since IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i.user_key, since ORDER BY valid_from DESC, scd_id DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY stay IS DISTINCT FROM lag(stay) OVER (PARTITION BY user_key ORDER BY since)
)
SELECT
    user_key,
    stay[1] AS segment,
    since AS valid_from,
    lead(since) OVER (PARTITION BY user_key ORDER BY since) AS valid_to
FROM changes
QUALIFY stay IS NOT NULL
