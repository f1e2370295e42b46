-- uses: wire_keys, payload_fields as fields, decoded as readings, timed
SELECT msg_offset,
       CASE WHEN is_empty THEN 'empty'
            WHEN NOT is_readable THEN 'unreadable'
            WHEN list_has_any(not_numbers, (SELECT list(wire_key) FROM wire_keys
                                            WHERE wire_key NOT IN ('NAME', 'LASTUPDATEDATETIME'))) THEN 'mistyped'
            ELSE 'ok' END AS parse_status,
       reading_time,
       * EXCLUDE (msg_offset, batch_id, broker_time, arrival, batch, not_numbers, is_empty, is_readable, reading_time)
FROM timed
