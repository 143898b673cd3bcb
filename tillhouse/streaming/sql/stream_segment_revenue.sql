-- uses: first_messages, utc_history
WITH enriched AS (
    SELECT moment::DATE AS date_key, coalesce(segment, 'Unknown') AS segment, amount
    FROM first_messages m
    LEFT JOIN utc_history h
        ON h.user_key = m.user_key AND valid_from <= moment AND coalesce(valid_to, 'infinity') > moment
    WHERE event_type = 'purchase' AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT date_key, segment, count(*) AS purchases, sum(if(isfinite(amount), amount, 0)) AS revenue
FROM enriched
GROUP BY ALL
