-- Requests per second per endpoint and status over 60-second windows sliding every 15 seconds.
WITH w AS (SELECT endpoint, status_code,
                  unnest(range(0, 4)) AS k, (epoch_us(ts) // 15000000) * 15000000 AS last_start FROM api_calls),
s AS (SELECT endpoint, status_code, last_start - k * 15000000 AS start_us FROM w)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end, endpoint, status_code,
       count(*) AS requests, count(*) / 60.0 AS rate
FROM s GROUP BY ALL
