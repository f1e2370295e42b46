-- uses: site_distances, hourly
WITH RECURSIVE high AS (
    SELECT *, row_number() OVER (ORDER BY hour_start, station_name) AS node
    FROM hourly SEMI JOIN sites USING (station_name) WHERE index_mean >= 100
), links AS (
    SELECT a.node, b.node AS next_node
    FROM high AS a JOIN site_distances USING (station_name) JOIN high AS b ON b.station_name = other
    WHERE km <= 5 AND abs(date_diff('hour', a.hour_start, b.hour_start)) <= 1
), reachable (origin, node) AS (
    SELECT node, node FROM links GROUP BY node HAVING min(next_node) = node
    UNION SELECT origin, next_node FROM reachable JOIN links USING (node)
)
SELECT min(hour_start) AS first_hour, arg_min(station_name, node) AS first_station, max(hour_start) AS last_hour,
       count(DISTINCT station_name) AS stations, count(*) AS station_hours, max(index_mean) AS peak_index
FROM high JOIN (SELECT node, min(origin) AS event FROM reachable GROUP BY node) USING (node) GROUP BY event
