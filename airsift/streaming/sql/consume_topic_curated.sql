-- uses: payload_fields as fields, decoded as readings, accepted, curated
SELECT * RENAME (arrival AS msg_offset, batch AS batch_id) FROM curated
