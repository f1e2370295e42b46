-- Each raw row's 14 sensors as ranges, and whether the row is the first stored one of its time and station.
SELECT id, station_name, lastupdatedatetime AS reading_time, is_first, unnest([
    {'sensor': 'no', 'high': no_max, 'low': no_min}, {'sensor': 'no2', 'high': no2_max, 'low': no2_min},
    {'sensor': 'ozone', 'high': ozone_max, 'low': ozone_min}, {'sensor': 'pm10', 'high': pm10_max, 'low': pm10_min},
    {'sensor': 'pm2', 'high': pm2_max, 'low': pm2_min}, {'sensor': 'so2', 'high': so2_max, 'low': so2_min},
    {'sensor': 'co', 'high': co_max, 'low': co_min}, {'sensor': 'co2', 'high': co2_max, 'low': co2_min},
    {'sensor': 'temprature', 'high': temprature_max, 'low': temprature_min},
    {'sensor': 'uv', 'high': uv_max, 'low': uv_min},
    {'sensor': 'humidity', 'high': humidity, 'low': humidity}, {'sensor': 'light', 'high': light, 'low': light},
    {'sensor': 'sound', 'high': sound, 'low': sound},
    {'sensor': 'air_pressure', 'high': air_pressure, 'low': air_pressure}
], recursive := true)
FROM (
    SELECT *, lastupdatedatetime IS NOT NULL
           AND id = min(id) OVER (PARTITION BY lastupdatedatetime, station_name) AS is_first
    FROM raw_store
)
