-- Place and time, scaled by the labelled incidents' mean and sample deviation.
WITH both_tables AS (
    SELECT 'labelled' AS source, id, ts, x, y FROM incidents
    UNION ALL
    SELECT 'unlabelled', id, ts, x, y FROM unlabelled_incidents
), long AS (
    SELECT source, id, unnest(['x', 'y', 'year', 'hour', 'month', 'day']) AS feature,
           unnest([CASE WHEN isfinite(x) THEN x END, CASE WHEN isfinite(y) THEN y END,
                   year(ts), hour(ts), month(ts), day(ts)]) AS v
    FROM both_tables
), learned AS (
    SELECT feature, avg(v) AS mean, nullif(stddev_samp(v), 0) AS deviation
    FROM long WHERE source = 'labelled' GROUP BY feature
)
SELECT source, id,
       max(z) FILTER (feature = 'x') AS x_z, max(z) FILTER (feature = 'y') AS y_z,
       max(z) FILTER (feature = 'year') AS year_z, max(z) FILTER (feature = 'hour') AS hour_z,
       max(z) FILTER (feature = 'month') AS month_z, max(z) FILTER (feature = 'day') AS day_z
FROM (SELECT *, (v - mean) / deviation AS z FROM long JOIN learned USING (feature))
GROUP BY source, id
