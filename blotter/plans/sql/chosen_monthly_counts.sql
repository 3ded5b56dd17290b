-- The default chosen categories, counted together per month.
SELECT year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS n
FROM incidents WHERE category IN ('SUICIDE', 'LARCENY/THEFT') AND ts IS NOT NULL
GROUP BY ALL
