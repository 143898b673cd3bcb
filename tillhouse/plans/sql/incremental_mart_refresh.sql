-- uses: materialize_table
SELECT *
FROM materialize_table
WHERE event_id IS NOT NULL
