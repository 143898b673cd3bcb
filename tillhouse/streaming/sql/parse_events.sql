-- uses: parsed_messages
SELECT * EXCLUDE (appended_at)
FROM parsed_messages
