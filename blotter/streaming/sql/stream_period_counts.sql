-- Incidents per month, district and category, counted in one go.
SELECT year(ts)::INT AS year, month(ts)::INT AS month, district, category, count(*) AS n
FROM incidents
WHERE ts IS NOT NULL AND district IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
