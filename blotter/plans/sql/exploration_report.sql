-- When each of the ten commonest categories peaks.
WITH ranked AS (
    SELECT category, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank
    FROM incidents WHERE category IS NOT NULL GROUP BY category
), faceted AS (
    SELECT category, unnest(['month', 'hour']) AS facet,
           unnest([month(ts), hour(ts)])::INT AS period
    FROM incidents JOIN ranked USING (category) WHERE category_rank <= 10 AND ts IS NOT NULL
), profiles AS (
    SELECT *, (n - avg(n) OVER own) / nullif(stddev_samp(n) OVER own, 0) AS z
    FROM (SELECT category, facet, period, count(*) AS n FROM faceted GROUP BY ALL)
    WINDOW own AS (PARTITION BY category, facet)
), peaks AS (
    SELECT * FROM profiles
    QUALIFY row_number() OVER (PARTITION BY category, facet ORDER BY n DESC, period) = 1
), covered AS (
    SELECT *, sum(n) OVER (ORDER BY category_rank) / sum(n) OVER () AS cumulative_share FROM ranked
)
SELECT c.category, c.category_rank, c.n, c.cumulative_share,
       m.period AS peak_month, m.z AS month_z, h.period AS peak_hour, h.z AS hour_z
FROM covered c
LEFT JOIN peaks m ON m.category = c.category AND m.facet = 'month'
LEFT JOIN peaks h ON h.category = c.category AND h.facet = 'hour'
WHERE c.category_rank <= 10
