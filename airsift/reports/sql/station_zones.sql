-- uses: site_distances
WITH RECURSIVE links AS (
    SELECT station_name, other FROM site_distances WHERE km <= 5
), reachable (station_name, other) AS (
    FROM links
    UNION SELECT reachable.station_name, links.other FROM reachable JOIN links ON links.station_name = reachable.other
)
SELECT station_name, min(other) AS zone_name, count(*) AS zone_size, count(links.other) - 1 AS direct_links
FROM reachable LEFT JOIN links USING (station_name, other) GROUP BY station_name
