-- Calls per endpoint and status plus the grand total.
SELECT endpoint, status_code, count(*) AS requests FROM api_calls GROUP BY GROUPING SETS ((endpoint, status_code), ())
