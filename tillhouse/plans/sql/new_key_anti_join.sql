SELECT *
FROM event_batches ANTI JOIN raw_events USING (event_id)
