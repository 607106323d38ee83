-- Non-missing values outside the inclusive range for age, hours per week and education number.
WITH u AS (SELECT 'age' AS "column", age AS v FROM census_raw
           UNION ALL SELECT 'hours_per_week', hours_per_week FROM census_raw
           UNION ALL SELECT 'education_num', education_num FROM census_raw),
b AS (SELECT * FROM (VALUES ('age', 17.0, 90.0), ('hours_per_week', 1.0, 99.0), ('education_num', 1.0, 16.0)) t("column", lo, hi))
SELECT "column", lo AS min_value, hi AS max_value, count(*) AS element_count,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS missing_count,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND (v < lo OR v > hi)) AS unexpected_count,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND (v < lo OR v > hi)) = 0 AS success
FROM u JOIN b USING ("column") GROUP BY ALL
