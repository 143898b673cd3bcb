SELECT event_id, count(*) AS n_records
FROM event_batches
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
