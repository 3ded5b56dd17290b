-- Each indicator level's rows in the two tables.
WITH both_tables AS (
    SELECT 'labelled' AS source, ts, day_of_week, district FROM incidents
    UNION ALL
    SELECT 'unlabelled', ts, day_of_week, district FROM unlabelled_incidents
), levels AS (
    SELECT source,
           unnest(['year', 'month', 'hour', 'weekday', 'district', 'district_year']) AS block,
           unnest([year(ts)::VARCHAR, month(ts)::VARCHAR, hour(ts)::VARCHAR, day_of_week, district,
                   district || '|' || year(ts)]) AS level
    FROM both_tables
), counts AS (
    SELECT block, level, count(*) FILTER (source = 'labelled') AS n_labelled,
           count(*) FILTER (source = 'unlabelled') AS n_unlabelled
    FROM levels WHERE level IS NOT NULL GROUP BY block, level
)
SELECT *, n_labelled / (SELECT count(*) FROM incidents) AS share_labelled,
       n_unlabelled / (SELECT count(*) FROM unlabelled_incidents) AS share_unlabelled,
       CASE WHEN n_labelled = 0 THEN 'unlabelled_only' WHEN n_unlabelled = 0 THEN 'labelled_only'
            ELSE 'both' END AS status
FROM counts
