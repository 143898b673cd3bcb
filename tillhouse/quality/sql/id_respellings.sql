-- uses: insert_if_absent
SELECT
    lower(trim(event_id, ' {}')) AS plain_id,
    count(*) AS spellings,
    min(event_id) AS first_spelling,
    max(event_id) AS last_spelling
FROM insert_if_absent
WHERE event_id IS NOT NULL
GROUP BY plain_id
HAVING count(*) > 1
