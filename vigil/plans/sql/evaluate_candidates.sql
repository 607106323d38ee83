-- Newest Staging against current Production per model, promoted at a 0.005 AUC gain.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
l AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_time DESC, event_id DESC) AS rn FROM ev),
cur AS (SELECT model_name, version, stage FROM l WHERE rn = 1),
cand AS (SELECT s.model_name, s.staging, p.production FROM
           (SELECT model_name, max(version) AS staging FROM cur WHERE stage = 'Staging' GROUP BY model_name) s
           LEFT JOIN (SELECT model_name, max(version) AS production FROM cur WHERE stage = 'Production' GROUP BY model_name) p
           USING (model_name)),
h AS (SELECT DISTINCT ON (model_name, model_version, row_id) * FROM holdout_scores WHERE score IS NOT NULL),
per AS (SELECT model_name, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM h GROUP BY ALL),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY model_name, model_version ORDER BY score) - neg AS below FROM per),
auc AS (SELECT model_name, model_version,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY ALL),
dec AS (SELECT c.model_name, c.staging, c.production, sa.auc AS staging_auc,
               CASE WHEN c.production IS NULL THEN 0.0 ELSE pa.auc END AS production_auc
        FROM cand c LEFT JOIN auc sa ON sa.model_name = c.model_name AND sa.model_version = c.staging
                    LEFT JOIN auc pa ON pa.model_name = c.model_name AND pa.model_version = c.production)
SELECT model_name, CAST(staging AS VARCHAR) AS staging_version, coalesce(CAST(production AS VARCHAR), 'none') AS production_version,
       round(staging_auc, 6) AS staging_auc, round(production_auc, 6) AS production_auc,
       round(staging_auc - production_auc, 6) AS improvement, 0.005 AS threshold,
       coalesce(staging_auc - production_auc >= 0.005, false) AS should_promote
FROM dec
