-- The points of the categories ranked 1 and 3 to 13.
WITH ranked AS (
    SELECT category, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank
    FROM incidents WHERE category IS NOT NULL GROUP BY category
)
SELECT id, category, category_rank, x, y
FROM incidents JOIN ranked USING (category)
WHERE category_rank <= 13 AND category_rank <> 2 AND isfinite(x) AND isfinite(y)
