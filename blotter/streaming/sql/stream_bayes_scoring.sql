-- Each unlabelled incident's likeliest category under naive Bayes on its patrol context.
WITH both_tables AS (
    SELECT id, category, district, ts FROM incidents
    WHERE category IS NOT NULL AND district IS NOT NULL AND ts IS NOT NULL
    UNION ALL
    SELECT id, NULL, district, ts FROM unlabelled_incidents
), levels AS (
    SELECT id, category, unnest([1, 2, 3, 4]) AS feature,
           unnest([district,
                   CASE WHEN hour(ts) >= 18 THEN 'EVENING' WHEN hour(ts) >= 13 THEN 'AFTERNOON'
                        WHEN hour(ts) >= 9 THEN 'MORNING' WHEN hour(ts) >= 5 THEN 'PRE-JOB'
                        WHEN hour(ts) >= 0 THEN 'NIGHT' END,
                   month(ts)::VARCHAR, (day(ts) // 10)::VARCHAR]) AS level
    FROM both_tables
), counts AS (
    SELECT category, feature, level, count(*) AS n FROM levels WHERE category IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT category, feature, sum(n) AS size FROM counts GROUP BY ALL
), scores AS (
    SELECT l.id, s.category,
           max(s.size) * product(CASE WHEN l.level IS NULL THEN 1
                                      ELSE coalesce(c.n / s.size, 0.001) END) AS score
    FROM levels l JOIN sizes s ON s.feature = l.feature
    LEFT JOIN counts c ON c.category = s.category AND c.feature = l.feature AND c.level = l.level
    WHERE l.category IS NULL GROUP BY l.id, s.category
)
SELECT id, min(category) FILTER (score >= top * (1 - 1e-9)) AS predicted,
       max(score) / sum(score) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY id) AS top FROM scores)
GROUP BY id
