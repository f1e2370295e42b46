-- uses: sites
SELECT station_name, count(*) AS row_count, min(last_updated_datetime) AS first_time,
       max(last_updated_datetime) AS last_time,
       count(DISTINCT last_updated_datetime::DATE) AS active_days, coalesce(positions, 0) AS positions,
       sites.latitude, sites.longitude
FROM curated_store LEFT JOIN sites USING (station_name) GROUP BY ALL
