-- Incidents per category, district, day part and date.
WITH daily AS (
    SELECT category, district,
           CASE WHEN hour(ts) >= 18 THEN 'EVENING' WHEN hour(ts) >= 13 THEN 'AFTERNOON'
                WHEN hour(ts) >= 9 THEN 'MORNING' WHEN hour(ts) >= 5 THEN 'PRE-JOB'
                WHEN hour(ts) >= 0 THEN 'NIGHT' END AS day_part,
           ts::DATE AS incident_date, month(ts)::INT AS month, (day(ts) // 10)::INT AS day_decade,
           count(*) AS n
    FROM incidents WHERE category IS NOT NULL AND district IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM daily
