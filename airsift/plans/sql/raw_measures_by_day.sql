-- Every raw row's measures as doubles, with its calendar day as the scope of the means.
SELECT id AS arrival, 0 AS batch, lastupdatedatetime::DATE AS scope, lastupdatedatetime AS reading_time, station_name,
       lattitude, longitude,
       ((pm2_max::DOUBLE + pm2_min::DOUBLE) / 2)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS pm2,
       ((pm10_max::DOUBLE + pm10_min::DOUBLE) / 2)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS pm10,
       ((no2_max::DOUBLE + no2_min::DOUBLE) / 2)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS no2,
       ((so2_max::DOUBLE + so2_min::DOUBLE) / 2)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS so2,
       ((co_max::DOUBLE + co_min::DOUBLE) / 2)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS co,
       ((temprature_max::DOUBLE + temprature_min::DOUBLE) / 2)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS temperature,
       humidity::DOUBLE AS humidity, air_pressure::DOUBLE AS air_pressure
FROM raw_store
