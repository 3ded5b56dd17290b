-- Summary statistics of both tables' numeric features.
WITH both_tables AS (
    SELECT 'labelled' AS source, id, ts, x, y FROM incidents
    UNION ALL
    SELECT 'unlabelled', id, ts, x, y FROM unlabelled_incidents
), long AS (
    SELECT source, id, unnest(['x', 'y', 'year', 'hour', 'month', 'day']) AS feature,
           unnest([CASE WHEN isfinite(x) THEN x END, CASE WHEN isfinite(y) THEN y END,
                   year(ts), hour(ts), month(ts), day(ts)]) AS v
    FROM both_tables
)
SELECT source, feature, count(*) AS n_rows, count(*) - count(v) AS n_missing, min(v) AS minimum,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM long GROUP BY source, feature
