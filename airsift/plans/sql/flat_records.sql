-- uses: decode_messages
SELECT * EXCLUDE (reading_time) REPLACE (replace(parse_status, 'empty', 'unreadable') AS parse_status)
FROM decode_messages
