-- A summary of every column of every model's submission.
WITH codes AS (
    SELECT category, row_number() OVER (ORDER BY category)::INT AS code FROM categories
), sheets AS (
    SELECT *, coalesce(len(probabilities) = (SELECT count(*) FROM codes)
                       AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1])
                           = len(probabilities), false) AS is_valid
    FROM score_sheets
), exported AS (
    SELECT model_name, any_value(probabilities) AS agreed FROM sheets WHERE is_valid
    GROUP BY model_name, incident_id HAVING count(DISTINCT probabilities) = 1
)
SELECT model_name, category, code::INT AS column_no, count(*) AS n_rows,
       avg(p) AS mean_probability, max(p) AS max_probability
FROM (SELECT model_name, generate_subscripts(agreed, 1) AS code, unnest(agreed) AS p FROM exported)
JOIN codes USING (code)
GROUP BY ALL
