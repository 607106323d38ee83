-- Shadow divergence per production and shadow version.
WITH p AS (SELECT request_id, arg_min(prediction, id) AS pp, arg_min(model_version, id) AS pv FROM inference_log
           WHERE request_id IS NOT NULL AND NOT starts_with(model_version, 'shadow-') GROUP BY request_id),
s AS (SELECT request_id, arg_min(prediction, id) AS sp, arg_min(model_version, id) AS sv FROM inference_log
      WHERE request_id IS NOT NULL AND starts_with(model_version, 'shadow-') GROUP BY request_id),
pairs AS (SELECT * FROM p JOIN s USING (request_id) WHERE pp IS NOT NULL AND sp IS NOT NULL)
SELECT pv AS production_version, regexp_replace(sv, '^shadow-v', '') AS shadow_version, count(*) AS total_requests,
       count(*) FILTER (WHERE pp <> sp) AS divergent, count(*) FILTER (WHERE pp <> sp) / count(*) AS divergence_rate
FROM pairs GROUP BY ALL
