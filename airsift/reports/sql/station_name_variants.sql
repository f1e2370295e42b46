SELECT station_name, normal_name,
       first(station_name) OVER (PARTITION BY normal_name ORDER BY row_count DESC, station_name) AS preferred_name,
       row_count, count(*) OVER (PARTITION BY normal_name) AS spellings
FROM (
    SELECT station_name, trim(regexp_replace(lower(nfc_normalize(station_name)), '[ \t]+', ' ', 'g'), ' ')
           AS normal_name,
           count(*) AS row_count
    FROM wire_readings GROUP BY ALL
) WHERE normal_name <> '' QUALIFY spellings > 1
