-- uses: payload_fields as fields, decoded as readings, accepted, curated
SELECT msg_offset, batch_id,
       CASE WHEN NOT is_readable THEN 'unreadable'
            WHEN NOT is_first THEN 'duplicate'
            WHEN station_name IS NULL THEN 'no_name'
            WHEN length(station_name) > 100 THEN 'long_name'
            WHEN NOT fits_raw THEN 'raw_overflow'
            WHEN reading_time IS NULL THEN 'no_time'
            WHEN lattitude IS NULL OR longitude IS NULL THEN 'no_position'
            ELSE 'curated_overflow' END AS reason,
       is_first AND fits_raw AS in_raw
FROM screened ANTI JOIN curated USING (arrival)
