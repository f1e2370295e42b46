-- uses: payload_fields as fields, decoded as readings, timed
SELECT msg_offset, batch_id, station_name, reading_time
FROM timed QUALIFY min(broker_time) OVER (PARTITION BY batch_id) >= TIMESTAMP '2024-03-03'
