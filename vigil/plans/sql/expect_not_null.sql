-- Null profile of all 15 ingested columns with the required non-null share of nine.
WITH l AS (SELECT *, CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income FROM census_raw),
m AS (SELECT * FROM (VALUES ('age', 1.0), ('education', 1.0), ('income', 1.0), ('hours_per_week', 1.0), ('sex', 1.0),
                            ('education_num', 1.0), ('workclass', 0.9), ('occupation', 0.9), ('native_country', 0.9)) t("column", mostly)),
c AS (
  SELECT 'age' AS "column", count(*) AS n, count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS miss, 1 AS pos FROM l UNION ALL
  SELECT 'workclass', count(*), count(*) FILTER (WHERE workclass IS NULL), 2 FROM l UNION ALL
  SELECT 'fnlwgt', count(*), count(*) FILTER (WHERE fnlwgt IS NULL OR isnan(fnlwgt)), 3 FROM l UNION ALL
  SELECT 'education', count(*), count(*) FILTER (WHERE education IS NULL), 4 FROM l UNION ALL
  SELECT 'education_num', count(*), count(*) FILTER (WHERE education_num IS NULL OR isnan(education_num)), 5 FROM l UNION ALL
  SELECT 'marital_status', count(*), count(*) FILTER (WHERE marital_status IS NULL), 6 FROM l UNION ALL
  SELECT 'occupation', count(*), count(*) FILTER (WHERE occupation IS NULL), 7 FROM l UNION ALL
  SELECT 'relationship', count(*), count(*) FILTER (WHERE relationship IS NULL), 8 FROM l UNION ALL
  SELECT 'race', count(*), count(*) FILTER (WHERE race IS NULL), 9 FROM l UNION ALL
  SELECT 'sex', count(*), count(*) FILTER (WHERE sex IS NULL), 10 FROM l UNION ALL
  SELECT 'capital_gain', count(*), count(*) FILTER (WHERE capital_gain IS NULL OR isnan(capital_gain)), 11 FROM l UNION ALL
  SELECT 'capital_loss', count(*), count(*) FILTER (WHERE capital_loss IS NULL OR isnan(capital_loss)), 12 FROM l UNION ALL
  SELECT 'hours_per_week', count(*), count(*) FILTER (WHERE hours_per_week IS NULL OR isnan(hours_per_week)), 13 FROM l UNION ALL
  SELECT 'native_country', count(*), count(*) FILTER (WHERE native_country IS NULL), 14 FROM l UNION ALL
  SELECT 'income', count(*), count(*) FILTER (WHERE income IS NULL), 15 FROM l)
SELECT c."column", n AS element_count, miss AS missing_count, 1 - miss / n AS non_null_share, m.mostly,
       CASE WHEN m.mostly IS NULL THEN NULL ELSE 1 - miss / n >= m.mostly END AS success
FROM c LEFT JOIN m USING ("column")
