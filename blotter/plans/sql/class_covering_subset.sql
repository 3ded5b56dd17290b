-- The first 22,000 incidents, and the first of each category that they lack.
SELECT id, category,
       CASE WHEN row_number() OVER (ORDER BY id) <= 22000 THEN 'prefix' ELSE 'added' END AS reason
FROM incidents
QUALIFY reason = 'prefix' OR (category IS NOT NULL AND id = min(id) OVER (PARTITION BY category))
