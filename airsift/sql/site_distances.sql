-- uses: sites
-- The great-circle distance between any two sites that are under 0.1 degrees of latitude, or 11 km, apart.
SELECT a.station_name, b.station_name AS other, 2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS km
FROM sites AS a JOIN sites AS b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
