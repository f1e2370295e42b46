-- uses: archived as readings, timed
SELECT row_id, lastupdatedatetime, reading_time FROM timed
