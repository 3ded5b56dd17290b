-- The points of the default chosen categories.
SELECT id, category, x, y
FROM incidents WHERE category IN ('SUICIDE', 'LARCENY/THEFT') AND isfinite(x) AND isfinite(y)
