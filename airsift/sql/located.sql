-- The curated rows with a usable position.
SELECT * FROM curated_store WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
