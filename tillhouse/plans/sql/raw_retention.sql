-- uses: insert_if_absent
SELECT
    moment::DATE AS date_key,
    product_key,
    event_type,
    coalesce(moment < TIMESTAMP '2024-02-19', false) AS expired,
    count(*) AS events,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount
FROM (
    SELECT *, CASE WHEN event_ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_ts) END AS moment
    FROM insert_if_absent
)
GROUP BY ALL
