-- Serving responses rebuilt from logged production scores.
SELECT DISTINCT ON (id) id, (CAST(prediction_proba AS DOUBLE) > 0.5)::INT AS prediction,
       round(CAST(prediction_proba AS DOUBLE), 4) AS prediction_proba, model_version,
       CASE WHEN CAST(prediction_proba AS DOUBLE) > 0.5 THEN '>50K' ELSE '<=50K' END AS income_label
FROM inference_log WHERE NOT starts_with(model_version, 'shadow-') AND prediction_proba IS NOT NULL
