-- Highest version now in each stage per model, or 'none'.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
l AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_time DESC, event_id DESC) AS rn FROM ev),
cur AS (SELECT model_name, version, stage, run_id FROM l WHERE rn = 1),
best AS (SELECT model_name, stage, max(version) AS v, arg_max(run_id, version) AS run_id FROM cur GROUP BY ALL),
grid AS (SELECT DISTINCT model_name, s.stage FROM cur,
         (VALUES ('Production'), ('Staging'), ('Archived'), ('None')) s(stage))
SELECT g.model_name, g.stage, coalesce(CAST(b.v AS VARCHAR), 'none') AS version, b.run_id, b.v IS NOT NULL AS available
FROM grid g LEFT JOIN best b USING (model_name, stage)
