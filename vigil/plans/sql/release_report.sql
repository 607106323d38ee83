-- Traffic, predictions, latency and errors while each promotion was live.
WITH live AS (
  SELECT event_id, version, lag(version) OVER w AS previous_version,
         event_time AS live_from, lead(event_time) OVER w AS live_until
  FROM (SELECT DISTINCT * FROM stage_events WHERE model_name = 'income-classifier' AND stage = 'Production')
  WINDOW w AS (ORDER BY event_time, event_id)
), served AS (
  SELECT l.event_id, count(*) AS predictions, avg(CASE WHEN prediction IS NOT NULL THEN (prediction = 1)::INT END) AS positive_share
  FROM live l JOIN (SELECT DISTINCT ON (id) * FROM inference_log) i
    ON i.timestamp >= live_from AND (live_until IS NULL OR i.timestamp < live_until)
  WHERE i.model_version NOT LIKE 'shadow-%' GROUP BY ALL
), answered AS (
  SELECT l.event_id, count(*) AS calls, avg(latency_s) AS mean_latency,
         avg(coalesce(status_code BETWEEN 500 AND 599, false)::INT) AS server_error_share
  FROM live l JOIN api_calls c ON c.ts >= live_from AND (live_until IS NULL OR c.ts < live_until)
  WHERE endpoint IN ('/predict', '/shadow') GROUP BY ALL
)
SELECT event_id, version, previous_version, live_from, live_until, coalesce(predictions, 0) AS predictions,
       positive_share, coalesce(calls, 0) AS calls, mean_latency, server_error_share,
       positive_share - lag(positive_share) OVER w AS positive_share_change,
       mean_latency - lag(mean_latency) OVER w AS mean_latency_change
FROM live LEFT JOIN served USING (event_id) LEFT JOIN answered USING (event_id)
WINDOW w AS (ORDER BY live_from, event_id)
