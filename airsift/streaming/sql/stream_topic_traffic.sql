-- uses: decode_messages
SELECT time_bucket(INTERVAL 15 MINUTE, broker_time) AS window_start, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (parse_status IN ('empty', 'unreadable')) AS unreadable,
       count(*) FILTER (parse_status = 'mistyped') AS mistyped
FROM topic_messages JOIN decode_messages USING (msg_offset) GROUP BY ALL
