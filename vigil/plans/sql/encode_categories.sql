-- Logged rows encoded with codes fitted on the Production snapshot; unseen values get -1.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events WHERE event_time <= TIMESTAMPTZ '2026-08-31 00:00:00+00'),
lt AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_time DESC, event_id DESC) AS rn FROM ev),
prod AS (SELECT max(version) AS v FROM lt WHERE rn = 1 AND stage = 'Production' AND model_name = 'income-classifier'),
r AS (SELECT s.* FROM reference_snapshot s JOIN prod ON s.model_version = CAST(prod.v AS VARCHAR)),
rc AS (SELECT trim(coalesce(workclass, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS workclass, trim(coalesce(education, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS education, trim(coalesce(marital_status, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS marital_status, trim(coalesce(occupation, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS occupation, trim(coalesce(relationship, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS relationship, trim(coalesce(race, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS race, trim(coalesce(sex, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sex, trim(coalesce(native_country, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS native_country FROM r),
u AS (UNPIVOT rc ON workclass, education, marital_status, occupation, relationship, race, sex, native_country INTO NAME "column" VALUE value),
d AS (SELECT DISTINCT "column", value FROM u),
codes AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM d),
rows AS (SELECT DISTINCT ON (id) id, trim(coalesce(workclass, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS workclass, trim(coalesce(education, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS education, trim(coalesce(marital_status, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS marital_status, trim(coalesce(occupation, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS occupation, trim(coalesce(relationship, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS relationship, trim(coalesce(race, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS race, trim(coalesce(sex, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sex, trim(coalesce(native_country, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS native_country FROM inference_log)
SELECT id, coalesce(workclass_code, -1) AS workclass, coalesce(education_code, -1) AS education, coalesce(marital_status_code, -1) AS marital_status, coalesce(occupation_code, -1) AS occupation, coalesce(relationship_code, -1) AS relationship, coalesce(race_code, -1) AS race, coalesce(sex_code, -1) AS sex, coalesce(native_country_code, -1) AS native_country
FROM rows
LEFT JOIN (SELECT value AS workclass_v, code AS workclass_code FROM codes WHERE "column" = 'workclass') j_workclass ON rows.workclass = j_workclass.workclass_v
LEFT JOIN (SELECT value AS education_v, code AS education_code FROM codes WHERE "column" = 'education') j_education ON rows.education = j_education.education_v
LEFT JOIN (SELECT value AS marital_status_v, code AS marital_status_code FROM codes WHERE "column" = 'marital_status') j_marital_status ON rows.marital_status = j_marital_status.marital_status_v
LEFT JOIN (SELECT value AS occupation_v, code AS occupation_code FROM codes WHERE "column" = 'occupation') j_occupation ON rows.occupation = j_occupation.occupation_v
LEFT JOIN (SELECT value AS relationship_v, code AS relationship_code FROM codes WHERE "column" = 'relationship') j_relationship ON rows.relationship = j_relationship.relationship_v
LEFT JOIN (SELECT value AS race_v, code AS race_code FROM codes WHERE "column" = 'race') j_race ON rows.race = j_race.race_v
LEFT JOIN (SELECT value AS sex_v, code AS sex_code FROM codes WHERE "column" = 'sex') j_sex ON rows.sex = j_sex.sex_v
LEFT JOIN (SELECT value AS native_country_v, code AS native_country_code FROM codes WHERE "column" = 'native_country') j_native_country ON rows.native_country = j_native_country.native_country_v
