-- Mean binary log loss per scored version with p clipped to [1e-15, 1 - 1e-15].
WITH h AS (SELECT DISTINCT ON (model_name, model_version, row_id) *, least(greatest(score, 1e-15), 1 - 1e-15) AS p
           FROM holdout_scores WHERE score IS NOT NULL)
SELECT model_name, model_version, count(*) AS rows, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
FROM h GROUP BY model_name, model_version
