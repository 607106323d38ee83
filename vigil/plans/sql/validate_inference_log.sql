-- The census checks that apply to logged production inferences (replays once, shadow rows out).
WITH l AS (SELECT DISTINCT ON (id) * FROM inference_log WHERE NOT starts_with(model_version, 'shadow-'))
SELECT 'not_null' AS "check", 'age' AS "column", count(*) AS element_count, count(*) FILTER (WHERE age IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE age IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE age IS NULL) / count(*) >= 1.0 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'education' AS "column", count(*) AS element_count, count(*) FILTER (WHERE education IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE education IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE education IS NULL) / count(*) >= 1.0 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'hours_per_week' AS "column", count(*) AS element_count, count(*) FILTER (WHERE hours_per_week IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE hours_per_week IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE hours_per_week IS NULL) / count(*) >= 1.0 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'sex' AS "column", count(*) AS element_count, count(*) FILTER (WHERE sex IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE sex IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE sex IS NULL) / count(*) >= 1.0 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'education_num' AS "column", count(*) AS element_count, count(*) FILTER (WHERE education_num IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE education_num IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE education_num IS NULL) / count(*) >= 1.0 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'workclass' AS "column", count(*) AS element_count, count(*) FILTER (WHERE workclass IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE workclass IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE workclass IS NULL) / count(*) >= 0.9 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'occupation' AS "column", count(*) AS element_count, count(*) FILTER (WHERE occupation IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE occupation IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE occupation IS NULL) / count(*) >= 0.9 AS success FROM l
UNION ALL
SELECT 'not_null' AS "check", 'native_country' AS "column", count(*) AS element_count, count(*) FILTER (WHERE native_country IS NULL) AS missing_count,
       0 AS unexpected_count, 1 - count(*) FILTER (WHERE native_country IS NULL) / count(*) AS observed,
       1 - count(*) FILTER (WHERE native_country IS NULL) / count(*) >= 0.9 AS success FROM l
UNION ALL
SELECT 'in_set', 'workclass', count(*), count(*) FILTER (WHERE workclass IS NULL), count(*) FILTER (WHERE workclass IS NOT NULL AND workclass NOT IN ('Private', 'Self-emp-not-inc', 'Self-emp-inc', 'Federal-gov', 'Local-gov', 'State-gov', 'Without-pay', 'Never-worked')),
       coalesce(1 - count(*) FILTER (WHERE workclass IS NOT NULL AND workclass NOT IN ('Private', 'Self-emp-not-inc', 'Self-emp-inc', 'Federal-gov', 'Local-gov', 'State-gov', 'Without-pay', 'Never-worked')) / nullif(count(*) FILTER (WHERE workclass IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE workclass IS NOT NULL AND workclass NOT IN ('Private', 'Self-emp-not-inc', 'Self-emp-inc', 'Federal-gov', 'Local-gov', 'State-gov', 'Without-pay', 'Never-worked')) / nullif(count(*) FILTER (WHERE workclass IS NOT NULL), 0), 1.0) >= 0.98 FROM l
UNION ALL
SELECT 'in_set', 'education', count(*), count(*) FILTER (WHERE education IS NULL), count(*) FILTER (WHERE education IS NOT NULL AND education NOT IN ('Bachelors', 'Some-college', '11th', 'HS-grad', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', '9th', '7th-8th', '12th', 'Masters', '1st-4th', '10th', 'Doctorate', '5th-6th', 'Preschool')),
       coalesce(1 - count(*) FILTER (WHERE education IS NOT NULL AND education NOT IN ('Bachelors', 'Some-college', '11th', 'HS-grad', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', '9th', '7th-8th', '12th', 'Masters', '1st-4th', '10th', 'Doctorate', '5th-6th', 'Preschool')) / nullif(count(*) FILTER (WHERE education IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE education IS NOT NULL AND education NOT IN ('Bachelors', 'Some-college', '11th', 'HS-grad', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', '9th', '7th-8th', '12th', 'Masters', '1st-4th', '10th', 'Doctorate', '5th-6th', 'Preschool')) / nullif(count(*) FILTER (WHERE education IS NOT NULL), 0), 1.0) >= 0.98 FROM l
UNION ALL
SELECT 'in_set', 'marital_status', count(*), count(*) FILTER (WHERE marital_status IS NULL), count(*) FILTER (WHERE marital_status IS NOT NULL AND marital_status NOT IN ('Married-civ-spouse', 'Divorced', 'Never-married', 'Separated', 'Widowed', 'Married-spouse-absent', 'Married-AF-spouse')),
       coalesce(1 - count(*) FILTER (WHERE marital_status IS NOT NULL AND marital_status NOT IN ('Married-civ-spouse', 'Divorced', 'Never-married', 'Separated', 'Widowed', 'Married-spouse-absent', 'Married-AF-spouse')) / nullif(count(*) FILTER (WHERE marital_status IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE marital_status IS NOT NULL AND marital_status NOT IN ('Married-civ-spouse', 'Divorced', 'Never-married', 'Separated', 'Widowed', 'Married-spouse-absent', 'Married-AF-spouse')) / nullif(count(*) FILTER (WHERE marital_status IS NOT NULL), 0), 1.0) >= 0.98 FROM l
UNION ALL
SELECT 'in_set', 'relationship', count(*), count(*) FILTER (WHERE relationship IS NULL), count(*) FILTER (WHERE relationship IS NOT NULL AND relationship NOT IN ('Wife', 'Own-child', 'Husband', 'Not-in-family', 'Other-relative', 'Unmarried')),
       coalesce(1 - count(*) FILTER (WHERE relationship IS NOT NULL AND relationship NOT IN ('Wife', 'Own-child', 'Husband', 'Not-in-family', 'Other-relative', 'Unmarried')) / nullif(count(*) FILTER (WHERE relationship IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE relationship IS NOT NULL AND relationship NOT IN ('Wife', 'Own-child', 'Husband', 'Not-in-family', 'Other-relative', 'Unmarried')) / nullif(count(*) FILTER (WHERE relationship IS NOT NULL), 0), 1.0) >= 0.98 FROM l
UNION ALL
SELECT 'in_set', 'race', count(*), count(*) FILTER (WHERE race IS NULL), count(*) FILTER (WHERE race IS NOT NULL AND race NOT IN ('White', 'Asian-Pac-Islander', 'Amer-Indian-Eskimo', 'Other', 'Black')),
       coalesce(1 - count(*) FILTER (WHERE race IS NOT NULL AND race NOT IN ('White', 'Asian-Pac-Islander', 'Amer-Indian-Eskimo', 'Other', 'Black')) / nullif(count(*) FILTER (WHERE race IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE race IS NOT NULL AND race NOT IN ('White', 'Asian-Pac-Islander', 'Amer-Indian-Eskimo', 'Other', 'Black')) / nullif(count(*) FILTER (WHERE race IS NOT NULL), 0), 1.0) >= 0.98 FROM l
UNION ALL
SELECT 'in_set', 'sex', count(*), count(*) FILTER (WHERE sex IS NULL), count(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female')),
       coalesce(1 - count(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female')) / nullif(count(*) FILTER (WHERE sex IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female')) / nullif(count(*) FILTER (WHERE sex IS NOT NULL), 0), 1.0) >= 1.0 FROM l
UNION ALL
SELECT 'in_set', 'prediction', count(*), count(*) FILTER (WHERE prediction IS NULL), count(*) FILTER (WHERE prediction IS NOT NULL AND prediction NOT IN (0, 1)),
       coalesce(1 - count(*) FILTER (WHERE prediction IS NOT NULL AND prediction NOT IN (0, 1)) / nullif(count(*) FILTER (WHERE prediction IS NOT NULL), 0), 1.0), coalesce(1 - count(*) FILTER (WHERE prediction IS NOT NULL AND prediction NOT IN (0, 1)) / nullif(count(*) FILTER (WHERE prediction IS NOT NULL), 0), 1.0) >= 1.0 FROM l
UNION ALL
SELECT 'between', 'age', count(*), count(*) FILTER (WHERE age IS NULL), count(*) FILTER (WHERE age IS NOT NULL AND (age < 17 OR age > 90)),
       coalesce(1 - count(*) FILTER (WHERE age IS NOT NULL AND (age < 17 OR age > 90)) / nullif(count(*) FILTER (WHERE age IS NOT NULL), 0), 1.0), count(*) FILTER (WHERE age IS NOT NULL AND (age < 17 OR age > 90)) = 0 FROM l
UNION ALL
SELECT 'between', 'hours_per_week', count(*), count(*) FILTER (WHERE hours_per_week IS NULL), count(*) FILTER (WHERE hours_per_week IS NOT NULL AND (hours_per_week < 1 OR hours_per_week > 99)),
       coalesce(1 - count(*) FILTER (WHERE hours_per_week IS NOT NULL AND (hours_per_week < 1 OR hours_per_week > 99)) / nullif(count(*) FILTER (WHERE hours_per_week IS NOT NULL), 0), 1.0), count(*) FILTER (WHERE hours_per_week IS NOT NULL AND (hours_per_week < 1 OR hours_per_week > 99)) = 0 FROM l
UNION ALL
SELECT 'between', 'education_num', count(*), count(*) FILTER (WHERE education_num IS NULL), count(*) FILTER (WHERE education_num IS NOT NULL AND (education_num < 1 OR education_num > 16)),
       coalesce(1 - count(*) FILTER (WHERE education_num IS NOT NULL AND (education_num < 1 OR education_num > 16)) / nullif(count(*) FILTER (WHERE education_num IS NOT NULL), 0), 1.0), count(*) FILTER (WHERE education_num IS NOT NULL AND (education_num < 1 OR education_num > 16)) = 0 FROM l
