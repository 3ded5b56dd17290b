-- Marching squares over the density of all incidents, at tenths of its peak.
WITH points AS (
    SELECT 'ALL' AS scope, id, x, y FROM incidents WHERE isfinite(x) AND isfinite(y)
), sigmas AS (
    SELECT scope, count(*) AS n,
           1.06 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
               * pow(count(*), -0.2) AS sigma_x,
           1.06 * least(stddev_samp(y), (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) / 1.34)
               * pow(count(*), -0.2) AS sigma_y,
           list(x ORDER BY id) AS xs, list(y ORDER BY id) AS ys
    FROM points GROUP BY ALL
), steps AS (
    SELECT *, -122.47::DOUBLE + step * ((-122.37::DOUBLE + 122.47::DOUBLE) / 99) AS x,
           37.70::DOUBLE + step * ((37.81::DOUBLE - 37.70::DOUBLE) / 99) AS y
    FROM (SELECT *, unnest(range(100))::INT AS step FROM sigmas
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
), levelled AS MATERIALIZED (
    SELECT *, level_no * peak / 10 AS level, density >= level_no * peak / 10 AS is_high
    FROM (SELECT *, max(density) OVER () AS peak, unnest(range(1, 10))::INT AS level_no FROM nodes)
), edges AS (
    -- Each edge of cell i, j with the steps to its two ends.
    SELECT level_no, i, j, unnest([1, 2, 3, 4]) AS edge,
           unnest([i, i + 1, i, i]) AS i1, unnest([j, j, j + 1, j]) AS j1,
           unnest([i + 1, i + 1, i + 1, i]) AS i2, unnest([j, j + 1, j + 1, j + 1]) AS j2,
           is_high AS south_west_is_high
    FROM levelled WHERE i < 99 AND j < 99
), crossings AS (
    SELECT e.*, a.level, count(*) OVER (PARTITION BY e.level_no, e.i, e.j) AS crossed,
           a.x + (b.x - a.x) * (a.level - a.density) / (b.density - a.density) AS x,
           a.y + (b.y - a.y) * (a.level - a.density) / (b.density - a.density) AS y
    FROM edges e
    JOIN levelled a ON a.level_no = e.level_no AND a.i = e.i1 AND a.j = e.j1
    JOIN levelled b ON b.level_no = e.level_no AND b.i = e.i2 AND b.j = e.j2
    WHERE a.is_high <> b.is_high
)
SELECT level_no, a.level, i, j, a.edge AS from_edge, b.edge AS to_edge,
       a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM crossings a JOIN crossings b USING (level_no, i, j)
WHERE a.edge < b.edge
  AND (a.crossed = 2 OR list_contains(CASE WHEN a.south_west_is_high THEN [14, 23]
                                           ELSE [12, 34] END, a.edge * 10 + b.edge))
