-- uses: payload_members
-- Each message's members as texts and as numbers, by key.
WITH typed AS (
    SELECT msg_offset, key, type,
           CASE WHEN type <> 'NULL' AND token <> 'NaN' THEN text END AS text,
           CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR token IN ('"NaN"', '"Infinity"', '"-Infinity"')
                THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM payload_members
)
SELECT msg_offset, batch_id, broker_time, msg_offset AS arrival, batch_id AS batch, texts, numbers, not_numbers,
       coalesce(octet_length(payload), 0) = 0 AS is_empty,
       coalesce(try(json_type(decode(payload))) = 'OBJECT', false) AS is_readable
FROM topic_messages LEFT JOIN (
    SELECT msg_offset, map_from_entries(list((key, text))) AS texts,
           map_from_entries(list((key, nullif(number, 'NaN'::DOUBLE)))) AS numbers,
           list(key) FILTER (number IS NULL AND type <> 'NULL') AS not_numbers
    FROM typed GROUP BY ALL
) USING (msg_offset)
