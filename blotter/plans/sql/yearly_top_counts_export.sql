-- Yearly counts of the ten commonest categories, numbered.
WITH ranked AS (
    SELECT category, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank
    FROM incidents WHERE category IS NOT NULL GROUP BY category
)
SELECT row_number() OVER (ORDER BY year, category) AS row_no, *
FROM (SELECT year(ts)::INT AS year, category, count(*) AS n
      FROM incidents JOIN ranked USING (category) WHERE category_rank <= 10 AND ts IS NOT NULL
      GROUP BY ALL)
