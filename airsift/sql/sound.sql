-- uses: screened
-- The readings that have a time and fit the raw table, repeats included.
SELECT * FROM screened WHERE reading_time IS NOT NULL AND fits_raw
