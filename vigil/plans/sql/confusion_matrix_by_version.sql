-- Actual against predicted class counts per scored version, zero cells included.
WITH h AS (SELECT DISTINCT ON (model_name, model_version, row_id) * FROM holdout_scores WHERE score IS NOT NULL),
v AS (SELECT DISTINCT model_name, model_version FROM h),
grid AS (SELECT model_name, model_version, a AS actual, p AS predicted FROM v, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
cnt AS (SELECT model_name, model_version, label AS actual, (score > 0.5)::INT AS predicted, count(*) AS n FROM h GROUP BY ALL)
SELECT g.model_name, g.model_version, g.actual, g.predicted, coalesce(n, 0) AS rows
FROM grid g LEFT JOIN cnt USING (model_name, model_version, actual, predicted)
