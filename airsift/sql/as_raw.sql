-- uses: timed
-- `readings` in the raw table's types. A cast from text rounds the shortest decimal form; an overflow is null.
SELECT arrival, batch, station_name,
       TRY_CAST(humidity::VARCHAR AS DECIMAL(5, 2)) AS humidity,
       TRY_CAST(light::VARCHAR AS DECIMAL(10, 2)) AS light,
       TRY_CAST(COLUMNS('^(no|no2|ozone|pm10|pm2|so2|co)_m..$')::VARCHAR AS DECIMAL(8, 2)),
       TRY_CAST(COLUMNS('^co2_m..$')::VARCHAR AS DECIMAL(10, 2)),
       TRY_CAST(COLUMNS('^temprature_m..$')::VARCHAR AS DECIMAL(5, 2)),
       TRY_CAST(COLUMNS('^(sound|uv_m..|air_pressure)$')::VARCHAR AS DECIMAL(8, 2)),
       reading_time AS lastupdatedatetime,
       TRY_CAST(COLUMNS('^(lattitude|longitude)$')::VARCHAR AS DECIMAL(10, 7))
FROM timed
