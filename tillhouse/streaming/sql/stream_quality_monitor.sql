-- uses: parsed_messages
WITH flagged AS (
    SELECT
        date_trunc('hour', appended_at) AS hour_start,
        event_id IS NULL AS lacks_id,
        product_key IS NULL AS lacks_product,
        coalesce(event_ts NOT BETWEEN -62135596800000 AND 253402300799999, true) AS lacks_time,
        event_type NOT IN ('page_view', 'add_to_cart', 'purchase') AS is_mistyped
    FROM parsed_messages
)
SELECT
    hour_start,
    count(*) AS messages,
    count(*) FILTER (lacks_id) AS no_id,
    count(*) FILTER (lacks_product) AS no_product,
    count(*) FILTER (lacks_time) AS no_time,
    count(*) FILTER (is_mistyped) AS bad_type,
    count(*) FILTER (lacks_id OR lacks_product OR lacks_time OR is_mistyped) AS faulty,
    faulty / messages AS fault_rate
FROM flagged
GROUP BY hour_start
