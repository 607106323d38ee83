-- Cumulative latency bucket counts per endpoint at the nine bounds and +Inf.
WITH b AS (SELECT * FROM (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1),
                                 ('0.25', 0.25), ('0.5', 0.5), ('1.0', 1.0), ('2.5', 2.5), ('+Inf', 'inf'::DOUBLE)) t(le, bound)),
e AS (SELECT endpoint, sum(latency_s) AS latency_sum, count(latency_s) AS latency_count FROM api_calls GROUP BY endpoint)
SELECT e.endpoint, b.le, (SELECT count(*) FROM api_calls a WHERE a.endpoint = e.endpoint AND a.latency_s <= b.bound) AS bucket_count,
       e.latency_sum, e.latency_count
FROM e, b
