-- Each unlabelled incident's likeliest category under Gaussian naive Bayes on the indicators.
WITH both_tables AS (
    SELECT id, category, ts, day_of_week, district FROM incidents WHERE category IS NOT NULL
    UNION ALL
    SELECT id, NULL, ts, day_of_week, district FROM unlabelled_incidents
), ones AS (
    SELECT id, category,
           unnest(['any', 'year=' || year(ts), 'month=' || month(ts), 'hour=' || hour(ts),
                   'district=' || district, 'pair=' || district || '|' || year(ts),
                   'weekday=' ||
                   list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                                  'Saturday', 'Sunday'], day_of_week)]) AS feature
    FROM both_tables
), counts AS (
    SELECT category AS label, feature, count(*) AS seen FROM ones
    WHERE category IS NOT NULL AND feature IS NOT NULL GROUP BY ALL
), normals AS (
    SELECT label, feature, size, coalesce(seen, 0) / size AS mean,
           greatest(size * mean * (1 - mean) / nullif(size - 1, 0), 0.001) AS variance
    FROM (SELECT label, seen AS size, unnest((SELECT list(DISTINCT feature) FROM counts)) AS feature
          FROM counts c WHERE c.feature = 'any')
    LEFT JOIN counts USING (label, feature)
    WHERE feature <> 'any'
), terms AS (
    -- The log score of a row of zeros, and what each 1 adds to it.
    SELECT label, 'any' AS feature, ln(size) - sum(ln(variance) + mean ** 2 / variance) / 2 AS term
    FROM normals GROUP BY label, size
    UNION ALL
    SELECT label, feature, (mean ** 2 - (1 - mean) ** 2) / (2 * variance) FROM normals
), scores AS (
    SELECT id, label, sum(term) - max(sum(term)) OVER (PARTITION BY id) AS behind
    FROM ones JOIN terms USING (feature) WHERE category IS NULL GROUP BY id, label
)
SELECT id, min(label) FILTER (behind >= -1e-9) AS predicted, 1 / sum(exp(behind)) AS probability
FROM scores GROUP BY id
