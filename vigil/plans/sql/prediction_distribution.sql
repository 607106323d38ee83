-- Production predictions per class, replays once, shadow rows and nulls out.
SELECT prediction, count(DISTINCT id) AS predictions FROM inference_log
WHERE NOT starts_with(model_version, 'shadow-') AND prediction IS NOT NULL GROUP BY prediction
