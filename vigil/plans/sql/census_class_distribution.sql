-- Rows and share (3 places) of each income value after label encoding.
WITH l AS (SELECT CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income FROM census_raw)
SELECT income, count(*) AS rows, round(count(*) / (SELECT count(*) FROM census_raw), 3) AS share FROM l GROUP BY income
