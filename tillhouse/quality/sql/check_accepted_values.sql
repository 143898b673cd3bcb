SELECT event_type, count(*) AS n_records
FROM raw_events
WHERE event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type
