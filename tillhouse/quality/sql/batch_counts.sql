WITH labelled AS (
    SELECT
        batch_id,
        CASE
            WHEN event_id IS NULL THEN 'without_id'
            WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'stored'
            WHEN batch_id > min(batch_id) OVER (PARTITION BY event_id) THEN 'stored'
            WHEN row_number() OVER (PARTITION BY event_id, batch_id ORDER BY arrival_no) > 1 THEN 'repeated'
            ELSE 'new'
        END AS fate
    FROM event_batches
)
SELECT
    batch_id,
    count(*) AS offered,
    count(*) FILTER (fate = 'without_id') AS without_id,
    count(*) FILTER (fate = 'stored') AS already_stored,
    count(*) FILTER (fate = 'repeated') AS repeated_in_batch,
    count(*) FILTER (fate = 'new') AS new_ids,
    count(*) FILTER (fate IN ('new', 'without_id')) AS inserted
FROM labelled
GROUP BY batch_id
