-- uses: parsed_messages
WITH repeated AS (
    SELECT count(*) - 1 AS extra_copies, epoch_us(max(appended_at)) - epoch_us(min(appended_at)) AS span_us
    FROM parsed_messages
    WHERE event_id IS NOT NULL
    GROUP BY event_id
    HAVING count(*) > 1
), bucketed AS (
    SELECT *, (SELECT min(1::BIGINT << n) FROM range(30) t(n) WHERE (3600000000 << n) >= span_us) AS hours
    FROM repeated
)
SELECT hours, count(*) AS event_ids, sum(extra_copies)::BIGINT AS extra_copies
FROM bucketed
GROUP BY hours
