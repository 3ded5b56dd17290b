-- Outcome counts and rates per setting and class.
WITH guesses AS (
    SELECT * FROM tuning_predictions WHERE observed IS NOT NULL AND predicted IS NOT NULL
), margins AS (
    SELECT model_name, setting, category,
           count(*) FILTER (is_observed) AS n_observed,
           count(*) FILTER (NOT is_observed) AS n_predicted,
           count(*) FILTER (is_observed AND observed = predicted) AS tp
    FROM (SELECT *, unnest([observed, predicted]) AS category, unnest([true, false]) AS is_observed
          FROM guesses)
    GROUP BY ALL
), outcomes AS (
    SELECT *, n_predicted - tp AS fp, n_observed - tp AS fn,
           (sum(n_observed) OVER own - n_observed - n_predicted + tp)::BIGINT AS tn,
           sum(n_observed) OVER own AS total, max(n_observed) OVER own AS most
    FROM margins WINDOW own AS (PARTITION BY model_name, setting)
)
SELECT model_name, setting, category, tp, fp, fn, tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS positive_value, tn / nullif(tn + fn, 0) AS negative_value,
       (tp + fn) / total AS prevalence, tp / total AS detection_rate,
       (sensitivity + specificity) / 2 AS balanced_accuracy, most / total AS no_information_rate
FROM outcomes
