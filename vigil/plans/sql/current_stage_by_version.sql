-- Current stage of every version from its latest event (time, then id).
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
l AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_time DESC, event_id DESC) AS rn FROM ev)
SELECT model_name, version, stage, event_time AS since, run_id FROM l WHERE rn = 1
