-- uses: scored_readings
SELECT * EXCLUDE (air_index) FROM scored_readings
