-- The unlabelled incidents' contexts, with their rows in both tables.
SELECT district,
       CASE WHEN hour(ts) >= 18 THEN 'EVENING' WHEN hour(ts) >= 13 THEN 'AFTERNOON'
            WHEN hour(ts) >= 9 THEN 'MORNING' WHEN hour(ts) >= 5 THEN 'PRE-JOB'
            WHEN hour(ts) >= 0 THEN 'NIGHT' END AS day_part,
       month(ts)::INT AS month, (day(ts) // 10)::INT AS day_decade,
       count(*) - count(category) AS n, count(category) AS n_labelled
FROM (SELECT district, ts, category FROM incidents WHERE category IS NOT NULL
      UNION ALL
      SELECT district, ts, NULL FROM unlabelled_incidents)
WHERE district IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL HAVING n > 0
