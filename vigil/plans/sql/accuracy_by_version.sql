-- Hold-out accuracy per scored version at the 0.5 cut-off.
WITH h AS (SELECT DISTINCT ON (model_name, model_version, row_id) * FROM holdout_scores WHERE score IS NOT NULL)
SELECT model_name, model_version, count(*) AS rows, avg(CASE WHEN (score > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM h GROUP BY model_name, model_version
