-- The reading columns of `fields`.
SELECT * EXCLUDE (texts, numbers),
       texts['NAME'] AS station_name, numbers['HUMIDITY'] AS humidity, numbers['LIGHT'] AS light,
       numbers['NO_MAX'] AS no_max, numbers['NO_MIN'] AS no_min,
       numbers['NO2_MAX'] AS no2_max, numbers['NO2_MIN'] AS no2_min,
       numbers['OZONE_MAX'] AS ozone_max, numbers['OZONE_MIN'] AS ozone_min,
       numbers['PM10_MAX'] AS pm10_max, numbers['PM10_MIN'] AS pm10_min,
       numbers['PM2_MAX'] AS pm2_max, numbers['PM2_MIN'] AS pm2_min,
       numbers['SO2_MAX'] AS so2_max, numbers['SO2_MIN'] AS so2_min,
       numbers['CO_MAX'] AS co_max, numbers['CO_MIN'] AS co_min,
       numbers['CO2_MAX'] AS co2_max, numbers['CO2_MIN'] AS co2_min,
       numbers['TEMPRATURE_MAX'] AS temprature_max, numbers['TEMPRATURE_MIN'] AS temprature_min,
       numbers['SOUND'] AS sound, numbers['UV_MAX'] AS uv_max, numbers['UV_MIN'] AS uv_min,
       numbers['AIR_PRESSURE'] AS air_pressure, texts['LASTUPDATEDATETIME'] AS lastupdatedatetime,
       numbers['Lattitude'] AS lattitude, numbers['Longitude'] AS longitude
FROM fields
