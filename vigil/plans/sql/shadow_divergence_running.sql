-- Cumulative shadow divergence as of each compared request, by production time then id.
WITH p AS (SELECT request_id, arg_min(prediction, id) AS pp, arg_min("timestamp", id) AS ts, min(id) AS pid FROM inference_log
           WHERE request_id IS NOT NULL AND NOT starts_with(model_version, 'shadow-') GROUP BY request_id),
s AS (SELECT request_id, arg_min(prediction, id) AS sp FROM inference_log
      WHERE request_id IS NOT NULL AND starts_with(model_version, 'shadow-') GROUP BY request_id),
pairs AS (SELECT * FROM p JOIN s USING (request_id) WHERE pp IS NOT NULL AND sp IS NOT NULL),
run AS (SELECT request_id, ts, count(*) OVER w AS total_requests, sum((pp <> sp)::INT) OVER w AS divergent FROM pairs
        WINDOW w AS (ORDER BY ts, pid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT request_id, ts, total_requests, divergent, divergent / total_requests AS divergence_rate FROM run
