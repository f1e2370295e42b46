-- uses: payload_fields as fields, decoded as readings, accepted
SELECT arrival AS msg_offset, batch AS batch_id,
       (SELECT coalesce(max(id), 0) FROM raw_store) + row_number() OVER (ORDER BY batch, arrival) AS id,
       * EXCLUDE (arrival, batch)
FROM as_raw WHERE arrival IN (SELECT arrival FROM accepted)
