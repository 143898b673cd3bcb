SELECT *
FROM event_batches
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY batch_id, arrival_no) = 1
