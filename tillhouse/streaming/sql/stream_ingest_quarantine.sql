-- uses: parsed_messages
SELECT
    partition_no,
    log_offset,
    event_id,
    CASE
        WHEN event_id IS NULL THEN 'quarantined'
        WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY event_id ORDER BY appended_at, partition_no, log_offset) > 1
            THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
FROM parsed_messages
