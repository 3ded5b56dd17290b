-- Weekday and district indicators without their baseline levels.
WITH both_tables AS (
    SELECT 'labelled' AS source, id, ts, day_of_week, district, x, y FROM incidents
    UNION ALL
    SELECT 'unlabelled', id, ts, day_of_week, district, x, y FROM unlabelled_incidents
), listed AS (
    SELECT *, (SELECT list_sort(list_distinct(list(district)))[2:] FROM incidents) AS districts,
           ['Monday', 'Saturday', 'Sunday', 'Thursday', 'Tuesday', 'Wednesday'] AS weekdays
    FROM both_tables
)
SELECT source, id,
       list_concat([(level IS NOT DISTINCT FROM day_of_week)::INT FOR level IN weekdays],
                   [(level IS NOT DISTINCT FROM district)::INT FOR level IN districts])
           AS indicators,
       x, y, hour(ts)::INT AS hour
FROM listed
