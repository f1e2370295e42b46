-- The keys of a reading, in wire order.
SELECT unnest([
    'NAME', 'HUMIDITY', 'LIGHT', 'NO_MAX', 'NO_MIN', 'NO2_MAX', 'NO2_MIN', 'OZONE_MAX', 'OZONE_MIN', 'PM10_MAX',
    'PM10_MIN', 'PM2_MAX', 'PM2_MIN', 'SO2_MAX', 'SO2_MIN', 'CO_MAX', 'CO_MIN', 'CO2_MAX', 'CO2_MIN', 'TEMPRATURE_MAX',
    'TEMPRATURE_MIN', 'SOUND', 'UV_MAX', 'UV_MIN', 'AIR_PRESSURE', 'LASTUPDATEDATETIME', 'Lattitude', 'Longitude'
]) AS wire_key
