-- Numeric calendar columns of every incident.
SELECT id, CASE WHEN year(ts) BETWEEN 2003 AND 2015 THEN year(ts)::INT END AS year,
       month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
       (ts + INTERVAL 12 HOUR)::DATE AS nearest_date,
       list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                      'Saturday', 'Sunday'], day_of_week) AS weekday_no
FROM incidents
