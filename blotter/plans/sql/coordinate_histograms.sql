-- Thirty equal bins over each coordinate's range.
WITH long AS (
    SELECT unnest(['x', 'y']) AS axis, unnest([x, y]) AS v
    FROM incidents WHERE isfinite(x) AND isfinite(y)
), spans AS (
    SELECT axis, min(v) AS low, max(v) - min(v) AS span FROM long GROUP BY axis
), counts AS (
    SELECT axis, least(floor(30 * (v - low) / nullif(span, 0)) + 1, 30)::INT AS bin_no,
           count(*) AS n
    FROM long JOIN spans USING (axis) GROUP BY ALL
)
SELECT axis, bin_no, low + span * (bin_no - 1) / 30 AS lower_edge,
       low + span * bin_no / 30 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM spans)
LEFT JOIN counts USING (axis, bin_no)
