-- uses: insert_if_absent
SELECT
    arrival_no,
    batch_id,
    event_id,
    if(event_id IN (SELECT event_id FROM raw_events), 'raw_events', 'event_batches') AS kept_from,
    concat_ws(
        ',',
        CASE WHEN offered.user_key IS DISTINCT FROM kept.user_key THEN 'user_key' END,
        CASE WHEN offered.product_key IS DISTINCT FROM kept.product_key THEN 'product_key' END,
        CASE WHEN offered.event_type IS DISTINCT FROM kept.event_type THEN 'event_type' END,
        CASE WHEN offered.quantity IS DISTINCT FROM kept.quantity THEN 'quantity' END,
        CASE WHEN offered.amount IS DISTINCT FROM kept.amount THEN 'amount' END,
        CASE WHEN offered.event_ts IS DISTINCT FROM kept.event_ts THEN 'event_ts' END
    ) AS differing_fields
FROM event_batches offered JOIN insert_if_absent kept USING (event_id)
WHERE differing_fields <> ''
