-- The kernel density of violent offences at every node, pooled and per category.
WITH points AS (
    SELECT unnest(['ALL', category]) AS scope, id, x, y FROM incidents
    WHERE category IN ('ASSAULT', 'ROBBERY', 'SEX OFFENSES FORCIBLE')
      AND isfinite(x) AND isfinite(y)
), sigmas AS (
    SELECT scope, count(*) AS n,
           1.06 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
               * pow(count(*), -0.2) AS sigma_x,
           1.06 * least(stddev_samp(y), (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) / 1.34)
               * pow(count(*), -0.2) AS sigma_y,
           list(x ORDER BY id) AS xs, list(y ORDER BY id) AS ys
    FROM points GROUP BY ALL
), steps AS (
    SELECT *, -122.47::DOUBLE + step * ((-122.37::DOUBLE + 122.47::DOUBLE) / 199) AS x,
           37.70::DOUBLE + step * ((37.81::DOUBLE - 37.70::DOUBLE) / 199) AS y
    FROM (SELECT *, unnest(range(200))::INT AS step FROM sigmas
          WHERE sigma_x > 0 AND sigma_y > 0)
), kernels AS (
    SELECT scope, step, x, y, 2 * pi() * sigma_x * sigma_y * n AS divisor,
           [exp(-0.5 * ((x - v) / sigma_x) ** 2) FOR v IN xs] AS along_x,
           [exp(-0.5 * ((y - v) / sigma_y) ** 2) FOR v IN ys] AS along_y
    FROM steps
), nodes AS (
    SELECT scope, a.step AS i, b.step AS j, a.x, b.y,
           list_dot_product(a.along_x, b.along_y) / a.divisor AS density
    FROM kernels a JOIN kernels b USING (scope)
)
SELECT scope, i, j, x, y, CASE WHEN density < 1e-6 THEN 0 ELSE density END AS density FROM nodes
