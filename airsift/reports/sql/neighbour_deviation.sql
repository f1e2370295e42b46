-- uses: site_distances, hourly
WITH nearest AS (
    FROM site_distances WHERE other <> station_name AND km <= 10
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY km, other) <= 5
)
SELECT own.station_name, own.hour_start, own.index_mean AS own_mean, count(*)::INT AS neighbours,
       median(theirs.index_mean) AS neighbour_median, own.index_mean - neighbour_median AS deviation
FROM hourly AS own JOIN nearest USING (station_name)
JOIN hourly AS theirs ON theirs.station_name = other AND theirs.hour_start = own.hour_start
GROUP BY 1, 2, 3 HAVING count(*) >= 2
