-- Bucket-interpolated 95th-percentile latency per endpoint and sliding window.
WITH w AS (SELECT endpoint, latency_s, unnest(range(0, 4)) AS k, (epoch_us(ts) // 15000000) * 15000000 AS last_start FROM api_calls),
s AS (SELECT endpoint, latency_s, last_start - k * 15000000 AS start_us FROM w),
c AS (SELECT start_us, endpoint, count(*) AS n,
             [0, count(*) FILTER (WHERE latency_s <= 0.005), count(*) FILTER (WHERE latency_s <= 0.01),
              count(*) FILTER (WHERE latency_s <= 0.025), count(*) FILTER (WHERE latency_s <= 0.05),
              count(*) FILTER (WHERE latency_s <= 0.1), count(*) FILTER (WHERE latency_s <= 0.25),
              count(*) FILTER (WHERE latency_s <= 0.5), count(*) FILTER (WHERE latency_s <= 1.0),
              count(*) FILTER (WHERE latency_s <= 2.5), count(*)] AS cs
      FROM s GROUP BY ALL),
i AS (SELECT *, 0.95 * n AS r, [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 2.5] AS bs,
             list_position([x >= 0.95 * n FOR x IN cs], true) AS pos FROM c)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end, endpoint, n AS requests,
       CASE WHEN pos = 11 THEN 2.5
            ELSE bs[pos - 1] + (bs[pos] - bs[pos - 1]) * (r - cs[pos - 1]) / (cs[pos] - cs[pos - 1]) END AS p95
FROM i
