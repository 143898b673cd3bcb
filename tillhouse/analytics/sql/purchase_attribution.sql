-- uses: timed_events
SELECT
    p.event_id,
    p.user_key,
    p.product_key,
    p.moment AS purchase_ts,
    count(v.event_id) AS prior_views,
    last(v.event_id ORDER BY v.event_ts, v.event_id) AS view_id,
    min(p.event_ts - v.event_ts) AS lag_ms
FROM timed_events p
LEFT JOIN (SELECT * FROM timed_events WHERE event_type = 'page_view') v
    ON v.user_key = p.user_key
    AND v.product_key = p.product_key
    AND v.event_ts BETWEEN p.event_ts - 604800000 AND p.event_ts
WHERE p.event_type = 'purchase' AND p.user_key IS NOT NULL AND p.product_key IS NOT NULL
GROUP BY ALL
