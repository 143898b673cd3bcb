SELECT *
FROM event_batches
WHERE event_id IS NULL
