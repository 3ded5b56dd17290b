-- Connected regions in which violent offences are over twice as dense as on average.
WITH RECURSIVE points AS (
    SELECT 'ALL' AS scope, id, x, y FROM incidents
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
), hot AS MATERIALIZED (
    SELECT i * 1000 + j AS node, density FROM nodes QUALIFY density > 2 * avg(density) OVER ()
), in_runs AS MATERIALIZED (
    -- Unbroken runs along j are linked as wholes; each is named by its first node.
    SELECT node, density, min(node) OVER (PARTITION BY gaps) AS run
    FROM (SELECT *, node - row_number() OVER (ORDER BY node) AS gaps FROM hot)
), touching AS MATERIALIZED (
    SELECT DISTINCT unnest([a.run, b.run]) AS run, unnest([b.run, a.run]) AS other
    FROM in_runs a JOIN in_runs b ON b.node = a.node + 1000
), linked(run, other) AS (
    SELECT DISTINCT run, run FROM in_runs
    UNION
    SELECT l.run, t.other FROM linked l JOIN touching t ON t.run = l.other
), nearest AS (
    SELECT floor((x + 122.47) / (0.10 / 199) + 0.5) * 1000
               + floor((y - 37.70) / (0.11 / 199) + 0.5) AS node, count(*) AS n
    FROM points WHERE x BETWEEN -122.47 AND -122.37 AND y BETWEEN 37.70 AND 37.81 GROUP BY ALL
)
SELECT region // 1000 AS first_i, region % 1000 AS first_j, count(*) AS nodes,
       max(density) AS peak_density, coalesce(sum(n), 0)::BIGINT AS n_incidents
FROM in_runs JOIN (SELECT run, min(other) AS region FROM linked GROUP BY run) USING (run)
LEFT JOIN nearest USING (node)
GROUP BY region
