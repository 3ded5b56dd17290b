-- Each model's two log losses over its gradable sheets.
WITH codes AS (
    SELECT category, row_number() OVER (ORDER BY category)::INT AS code FROM categories
), sheets AS (
    SELECT *, coalesce(len(probabilities) = (SELECT count(*) FROM codes)
                       AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1])
                           = len(probabilities), false) AS is_valid
    FROM score_sheets
), graded AS (
    SELECT model_name, CASE WHEN is_valid THEN code END AS truth,
           [least(greatest(p, 1e-15), 1 - 1e-15) FOR p IN probabilities] AS clipped
    FROM sheets LEFT JOIN incidents ON id = incident_id LEFT JOIN codes USING (category)
)
SELECT model_name, count(truth) AS n_graded, count(*) - count(truth) AS n_skipped,
       avg(-ln(clipped[truth])) AS multiclass_loss,
       avg(-ln(clipped[truth]) + ln(1 - clipped[truth]) - list_sum([ln(1 - p) FOR p IN clipped]))
           AS binary_sum_loss
FROM graded GROUP BY model_name
