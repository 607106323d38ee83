-- Share of non-null values inside the allowed set per categorical column and the label.
WITH l AS (SELECT *, CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income FROM census_raw),
c AS (
  SELECT 'workclass' AS "column", count(*) AS n, count(*) FILTER (WHERE workclass IS NULL) AS miss,
         count(*) FILTER (WHERE workclass IS NOT NULL AND workclass NOT IN ('Private', 'Self-emp-not-inc', 'Self-emp-inc', 'Federal-gov', 'Local-gov', 'State-gov', 'Without-pay', 'Never-worked')) AS bad, 0.98 AS mostly FROM l
  UNION ALL
  SELECT 'education' AS "column", count(*) AS n, count(*) FILTER (WHERE education IS NULL) AS miss,
         count(*) FILTER (WHERE education IS NOT NULL AND education NOT IN ('Bachelors', 'Some-college', '11th', 'HS-grad', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', '9th', '7th-8th', '12th', 'Masters', '1st-4th', '10th', 'Doctorate', '5th-6th', 'Preschool')) AS bad, 0.98 AS mostly FROM l
  UNION ALL
  SELECT 'marital_status' AS "column", count(*) AS n, count(*) FILTER (WHERE marital_status IS NULL) AS miss,
         count(*) FILTER (WHERE marital_status IS NOT NULL AND marital_status NOT IN ('Married-civ-spouse', 'Divorced', 'Never-married', 'Separated', 'Widowed', 'Married-spouse-absent', 'Married-AF-spouse')) AS bad, 0.98 AS mostly FROM l
  UNION ALL
  SELECT 'relationship' AS "column", count(*) AS n, count(*) FILTER (WHERE relationship IS NULL) AS miss,
         count(*) FILTER (WHERE relationship IS NOT NULL AND relationship NOT IN ('Wife', 'Own-child', 'Husband', 'Not-in-family', 'Other-relative', 'Unmarried')) AS bad, 0.98 AS mostly FROM l
  UNION ALL
  SELECT 'race' AS "column", count(*) AS n, count(*) FILTER (WHERE race IS NULL) AS miss,
         count(*) FILTER (WHERE race IS NOT NULL AND race NOT IN ('White', 'Asian-Pac-Islander', 'Amer-Indian-Eskimo', 'Other', 'Black')) AS bad, 0.98 AS mostly FROM l
  UNION ALL
  SELECT 'sex' AS "column", count(*) AS n, count(*) FILTER (WHERE sex IS NULL) AS miss,
         count(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female')) AS bad, 1.0 AS mostly FROM l
  UNION ALL
  SELECT 'income', count(*), count(*) FILTER (WHERE income IS NULL), count(*) FILTER (WHERE income NOT IN (0, 1)), 1.0 FROM l)
SELECT "column", n AS element_count, miss AS missing_count, bad AS unexpected_count,
       coalesce(1 - bad / nullif(n - miss, 0), 1.0) AS in_share, mostly,
       coalesce(1 - bad / nullif(n - miss, 0), 1.0) >= mostly AS success
FROM c
