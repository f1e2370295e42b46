SELECT last_updated_datetime, station_name, air_index,
       (0.5 * pm2 + 0.25 * pm10 + 0.15 * no2 + 0.5 * so2 + 0.5 * co)::DECIMAL(12, 4) AS expected_score,
       if(expected_score - air_index IS NULL, 'incomplete', 'mismatch') AS finding
FROM curated_store WHERE coalesce(abs(expected_score - air_index) > 0.51, true)
