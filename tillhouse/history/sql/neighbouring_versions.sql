-- uses: utc_history
SELECT
    *,
    lag(valid_from) OVER in_order AS earlier_from,
    lag(valid_to) OVER in_order AS earlier_to,
    lag(segment) OVER in_order AS earlier_segment
FROM (SELECT *, count(*) AS copies FROM utc_history GROUP BY ALL)
WINDOW in_order AS (PARTITION BY user_key ORDER BY valid_from, scd_id)
