-- uses: first_messages
WITH compared AS (
    SELECT
        date_trunc('hour', appended_at) AS hour_start,
        r.event_id IS NOT NULL AS stored,
        m.user_key IS NOT DISTINCT FROM r.user_key
            AND m.product_key IS NOT DISTINCT FROM r.product_key
            AND m.event_type IS NOT DISTINCT FROM r.event_type
            AND m.quantity IS NOT DISTINCT FROM r.quantity
            AND m.amount IS NOT DISTINCT FROM r.amount
            AND m.event_ts IS NOT DISTINCT FROM r.event_ts AS same
    FROM first_messages m LEFT JOIN raw_events r ON m.event_id = r.event_id
)
SELECT
    hour_start,
    count(*) AS event_ids,
    count(*) FILTER (NOT stored) AS missing,
    count(*) FILTER (stored AND same) AS matching,
    count(*) FILTER (stored AND NOT same) AS differing
FROM compared
GROUP BY hour_start
