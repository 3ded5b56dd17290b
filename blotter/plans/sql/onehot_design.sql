-- The design column of every incident's 1 in each of the six blocks.
WITH both_tables AS (
    SELECT 'labelled' AS source, id, ts, day_of_week, district FROM incidents
    UNION ALL
    SELECT 'unlabelled', id, ts, day_of_week, district FROM unlabelled_incidents
), levels AS (
    SELECT source, id, unnest([1, 2, 3, 4, 5, 6]) AS block,
           unnest(['', '', '', district, '', district]) AS name,
           unnest([year(ts),
                   list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                                  'Saturday', 'Sunday'], day_of_week),
                   hour(ts), 0, month(ts), year(ts)]) AS number
    FROM both_tables
), layout AS (
    SELECT *, (row_number() OVER (ORDER BY block, name, number) - 1)::INT AS place
    FROM (SELECT block, name, number FROM levels
          WHERE source = 'labelled' AND name IS NOT NULL AND number IS NOT NULL
          UNION
          SELECT 2, '', unnest(range(1, 8)))
)
SELECT source, id,
       max(place) FILTER (block = 1) AS year_index,
       max(place) FILTER (block = 2) AS weekday_index,
       max(place) FILTER (block = 3) AS hour_index,
       max(place) FILTER (block = 4) AS district_index,
       max(place) FILTER (block = 5) AS month_index,
       max(place) FILTER (block = 6) AS district_year_index,
       (SELECT count(*)::INT FROM layout) AS width
FROM levels LEFT JOIN layout USING (block, name, number)
GROUP BY source, id
