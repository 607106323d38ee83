-- Rows per split and class of the exact 80/20 split by largest remainder.
WITH l AS (SELECT CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income FROM census_raw),
cnt AS (SELECT income, count(*) AS n FROM l GROUP BY income),
tot AS (SELECT sum(n) AS total, CAST(ceil(0.2 * sum(n)) AS BIGINT) AS t_all FROM cnt),
q AS (SELECT income, n, t_all, (t_all * n) // total AS base, (t_all * n) % total AS rem FROM cnt, tot),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, income) AS pos, t_all - sum(base) OVER () AS extra FROM q),
t AS (SELECT income, n, base + CASE WHEN pos <= extra THEN 1 ELSE 0 END AS t FROM r)
SELECT 'test' AS split, income, t AS rows FROM t
UNION ALL SELECT 'train', income, n - t FROM t
