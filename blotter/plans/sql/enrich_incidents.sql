-- Calendar labels, weekend flag and address type of every incident.
WITH both_tables AS (
    SELECT 'labelled' AS source, id, ts, day_of_week, address FROM incidents
    UNION ALL
    SELECT 'unlabelled', id, ts, day_of_week, address FROM unlabelled_incidents
)
SELECT source, id, strftime(ts, '%Y') AS year_text, strftime(ts, '%m') AS month_text,
       strftime(ts, '%d') AS day_text, strftime(ts, '%H') AS hour_text,
       strftime(ts, '%Y-%m') AS year_month,
       list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                      'Saturday', 'Sunday'], day_of_week) AS weekday_no,
       CASE WHEN weekday_no >= 5 THEN 'Weekend' ELSE 'Weekday' END AS week_part,
       CASE WHEN len(string_split(regexp_replace(address, '/$', ''), '/')) = 2
            THEN 'Intersection' ELSE 'Non-Intersection' END AS address_type
FROM both_tables
