-- Every score sheet's predicted category beside the observed one.
WITH codes AS (
    SELECT category, row_number() OVER (ORDER BY category)::INT AS code FROM categories
), sheets AS (
    SELECT *, coalesce(len(probabilities) = (SELECT count(*) FROM codes)
                       AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1])
                           = len(probabilities), false) AS is_valid
    FROM score_sheets
)
SELECT incident_id, model_name, is_valid, c.category AS predicted,
       CASE WHEN is_valid THEN list_max(probabilities) END AS p_predicted,
       i.category AS observed, c.category = i.category AS is_right
FROM sheets
LEFT JOIN codes c
       ON c.code = CASE WHEN is_valid THEN list_position(probabilities, list_max(probabilities)) END
LEFT JOIN incidents i ON i.id = incident_id
