-- Category codes of the cleaned census rows: distinct values per column numbered in code-point order.
WITH c AS (SELECT trim(coalesce(workclass, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS workclass, trim(coalesce(education, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS education, trim(coalesce(marital_status, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS marital_status, trim(coalesce(occupation, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS occupation, trim(coalesce(relationship, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS relationship, trim(coalesce(race, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS race, trim(coalesce(sex, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sex, trim(coalesce(native_country, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS native_country FROM census_raw),
u AS (UNPIVOT c ON workclass, education, marital_status, occupation, relationship, race, sex, native_country INTO NAME "column" VALUE value),
d AS (SELECT DISTINCT "column", value FROM u)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM d
