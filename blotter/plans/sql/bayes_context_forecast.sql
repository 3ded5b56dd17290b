-- Each unlabelled context's likeliest dominant category under naive Bayes.
WITH daily AS (
    SELECT category, district,
           CASE WHEN hour(ts) >= 18 THEN 'EVENING' WHEN hour(ts) >= 13 THEN 'AFTERNOON'
                WHEN hour(ts) >= 9 THEN 'MORNING' WHEN hour(ts) >= 5 THEN 'PRE-JOB'
                WHEN hour(ts) >= 0 THEN 'NIGHT' END AS day_part,
           ts::DATE AS incident_date, month(ts)::INT AS month, (day(ts) // 10)::INT AS day_decade,
           count(*) AS n
    FROM incidents WHERE category IS NOT NULL AND district IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), examples AS (
    SELECT district, day_part, month, day_decade, category, n AS peak_count,
           incident_date AS peak_date
    FROM daily
    QUALIFY row_number() OVER (PARTITION BY district, day_part, month, day_decade
                               ORDER BY n DESC, category, incident_date) = 1
), asked AS (
    SELECT district,
           CASE WHEN hour(ts) >= 18 THEN 'EVENING' WHEN hour(ts) >= 13 THEN 'AFTERNOON'
                WHEN hour(ts) >= 9 THEN 'MORNING' WHEN hour(ts) >= 5 THEN 'PRE-JOB'
                WHEN hour(ts) >= 0 THEN 'NIGHT' END AS day_part,
           month(ts)::INT AS month, (day(ts) // 10)::INT AS day_decade, count(*) AS n
    FROM unlabelled_incidents WHERE district IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), levels AS (
    SELECT *, unnest([1, 2, 3, 4]) AS feature,
           unnest([district, day_part, month::VARCHAR, day_decade::VARCHAR]) AS level
    FROM (SELECT * FROM examples UNION ALL BY NAME SELECT * FROM asked)
), counts AS (
    SELECT category AS label, feature, level, count(*) AS seen FROM levels
    WHERE category IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT label, feature, sum(seen) AS size FROM counts GROUP BY ALL
), scores AS (
    SELECT district, day_part, month, day_decade, n, label,
           max(size) * product(coalesce(seen / size, 0.001)) AS score
    FROM levels JOIN sizes USING (feature) LEFT JOIN counts USING (label, feature, level)
    WHERE category IS NULL GROUP BY ALL
)
SELECT district, day_part, month, day_decade, n,
       min(label) FILTER (score >= top * (1 - 1e-9)) AS predicted,
       max(score) / sum(score) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY district, day_part, month, day_decade) AS top
      FROM scores)
GROUP BY ALL
