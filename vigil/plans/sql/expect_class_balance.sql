-- Positive income share (4 places) and whether it lies in [0.20, 0.40].
WITH l AS (SELECT CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income FROM census_raw)
SELECT round(avg(income), 4) AS positive_rate, coalesce(avg(income) BETWEEN 0.2 AND 0.4, false) AS success FROM l
