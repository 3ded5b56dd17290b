-- The full confusion matrix of each model's best setting.
WITH guesses AS (
    SELECT * FROM tuning_predictions WHERE observed IS NOT NULL AND predicted IS NOT NULL
), leaders AS (
    SELECT model_name, setting
    FROM (SELECT model_name, setting, resample, avg((observed = predicted)::INT) AS accuracy
          FROM guesses GROUP BY ALL)
    GROUP BY model_name, setting
    QUALIFY avg(accuracy) >= max(avg(accuracy)) OVER (PARTITION BY model_name) - 1e-12
), kept AS (
    SELECT * FROM guesses
    JOIN (SELECT model_name, min(setting) AS setting FROM leaders GROUP BY model_name)
    USING (model_name, setting)
), classes AS (
    SELECT DISTINCT model_name, setting, unnest([observed, predicted]) AS category FROM kept
), pairs AS (
    SELECT model_name, setting, p.category AS predicted, o.category AS observed
    FROM classes p JOIN classes o USING (model_name, setting)
)
SELECT model_name, setting, predicted, observed, count(incident_id) AS n
FROM pairs LEFT JOIN kept USING (model_name, setting, predicted, observed)
GROUP BY ALL
