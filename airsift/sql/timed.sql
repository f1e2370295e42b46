-- `readings` with their parsed time. A text is valid if the time prints back to it.
SELECT * EXCLUDE (lenient),
       CASE WHEN strftime(lenient, '%d-%m-%Y %H:%M') = lastupdatedatetime AND year(lenient) > 0
           THEN lenient END AS reading_time
FROM (SELECT *, try_strptime(lastupdatedatetime, '%d-%m-%Y %H:%M') AS lenient FROM readings)
