-- uses: parsed_messages
SELECT * EXCLUDE (event) FROM parsed_messages WHERE event IS NOT NULL
