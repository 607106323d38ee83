-- Share of compared requests whose shadow class differs from Production's.
WITH p AS (SELECT request_id, arg_min(prediction, id) AS pp FROM inference_log
           WHERE request_id IS NOT NULL AND NOT starts_with(model_version, 'shadow-') GROUP BY request_id),
s AS (SELECT request_id, arg_min(prediction, id) AS sp FROM inference_log
      WHERE request_id IS NOT NULL AND starts_with(model_version, 'shadow-') GROUP BY request_id),
pairs AS (SELECT * FROM p JOIN s USING (request_id) WHERE pp IS NOT NULL AND sp IS NOT NULL)
SELECT count(*) AS total_requests, count(*) FILTER (WHERE pp <> sp) AS divergent,
       coalesce(count(*) FILTER (WHERE pp <> sp) / nullif(count(*), 0), 0.0) AS divergence_rate
FROM pairs
