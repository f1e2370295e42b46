-- uses: payload_members, wire_keys
SELECT key AS json_key, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       key IS NOT DISTINCT FROM wire_key AS is_known, nullif(wire_key, key) AS likely_key
FROM payload_members
LEFT JOIN wire_keys ON translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = lower(wire_key)
GROUP BY key, wire_key
