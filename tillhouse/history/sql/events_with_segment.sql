-- uses: stg_events, utc_history
WITH open_versions AS (
    SELECT * FROM utc_history
    WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT
    event_id, e.user_key, event_type, amount, event_timestamp AS event_time,
    h.scd_id, h.segment AS segment_then, o.segment AS segment_now
FROM stg_events e
LEFT JOIN utc_history h
    ON h.user_key = e.user_key
    AND h.valid_from <= event_timestamp
    AND coalesce(h.valid_to, 'infinity') > event_timestamp
LEFT JOIN open_versions o ON o.user_key = e.user_key
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY h.valid_from DESC, h.scd_id DESC) = 1
