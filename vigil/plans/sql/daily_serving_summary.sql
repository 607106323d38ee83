-- Per UTC day and endpoint: volume, rejections, errors, latency, p95 and positive share.
WITH c AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, endpoint, count(*) AS calls,
                  count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS ok,
                  count(*) FILTER (WHERE status_code = 422) AS rejected,
                  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
                  avg(latency_s) AS mean_latency,
                  avg(CASE WHEN prediction IS NOT NULL THEN (prediction = 1)::INT END) AS positive_share,
                  [0, count(*) FILTER (WHERE latency_s <= 0.005), count(*) FILTER (WHERE latency_s <= 0.01),
                   count(*) FILTER (WHERE latency_s <= 0.025), count(*) FILTER (WHERE latency_s <= 0.05),
                   count(*) FILTER (WHERE latency_s <= 0.1), count(*) FILTER (WHERE latency_s <= 0.25),
                   count(*) FILTER (WHERE latency_s <= 0.5), count(*) FILTER (WHERE latency_s <= 1.0),
                   count(*) FILTER (WHERE latency_s <= 2.5), count(*)] AS cs
           FROM api_calls GROUP BY ALL),
i AS (SELECT *, 0.95 * calls AS r, [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 2.5] AS bs,
             list_position([x >= 0.95 * calls FOR x IN cs], true) AS pos FROM c)
SELECT day, endpoint, calls, ok, rejected, server_errors, mean_latency,
       CASE WHEN pos = 11 THEN 2.5
            ELSE bs[pos - 1] + (bs[pos] - bs[pos - 1]) * (r - cs[pos - 1]) / (cs[pos] - cs[pos - 1]) END AS p95,
       positive_share
FROM i
