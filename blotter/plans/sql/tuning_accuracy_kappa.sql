-- Accuracy and kappa of every setting over its resamples.
WITH guesses AS (
    SELECT * FROM tuning_predictions WHERE observed IS NOT NULL AND predicted IS NOT NULL
), margins AS (
    SELECT model_name, setting, resample, category,
           count(*) FILTER (is_observed) AS n_observed,
           count(*) FILTER (NOT is_observed) AS n_predicted,
           count(*) FILTER (is_observed AND observed = predicted) AS tp
    FROM (SELECT *, unnest([observed, predicted]) AS category, unnest([true, false]) AS is_observed
          FROM guesses)
    GROUP BY ALL
), grades AS (
    SELECT model_name, setting, resample, sum(n_observed) AS n, sum(tp) AS hits,
           sum(tp) / sum(n_observed) AS accuracy,
           sum(n_observed * n_predicted) / sum(n_observed) ** 2 AS chance
    FROM margins GROUP BY ALL
), summary AS (
    SELECT model_name, setting, count(*) AS resamples, sum(hits)::BIGINT AS n_right,
           sum(n - hits)::BIGINT AS n_wrong, avg(accuracy) AS mean_accuracy,
           stddev_samp(accuracy) AS sd_accuracy,
           avg((accuracy - chance) / nullif(1 - chance, 0)) AS mean_kappa
    FROM grades GROUP BY ALL
)
SELECT * EXCLUDE (top),
       setting = min(setting) FILTER (mean_accuracy >= top - 1e-12) OVER (PARTITION BY model_name)
           AS is_best
FROM (SELECT *, max(mean_accuracy) OVER (PARTITION BY model_name) AS top FROM summary)
