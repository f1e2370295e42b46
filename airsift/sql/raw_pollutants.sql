-- uses: raw_ranges
-- The five ranges that feed the index.
SELECT * RENAME (sensor AS pollutant) FROM raw_ranges WHERE sensor IN ('pm2', 'pm10', 'no2', 'so2', 'co')
