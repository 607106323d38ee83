-- Exact ROC area per scored version; ties count one half.
WITH h AS (SELECT DISTINCT ON (model_name, model_version, row_id) * FROM holdout_scores WHERE score IS NOT NULL),
per AS (SELECT model_name, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM h GROUP BY ALL),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY model_name, model_version ORDER BY score) - neg AS below FROM per)
SELECT model_name, model_version, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY model_name, model_version
