-- Logged rows in model order, cleaned, with fnlwgt 0 and nulls filled.
SELECT DISTINCT ON (id) id, coalesce(age, 0) AS age, 0 AS fnlwgt, coalesce(education_num, 0) AS education_num,
       coalesce(capital_gain, 0) AS capital_gain, coalesce(capital_loss, 0) AS capital_loss,
       coalesce(hours_per_week, 0) AS hours_per_week,
       trim(coalesce(workclass, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS workclass,
       trim(coalesce(education, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS education,
       trim(coalesce(marital_status, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS marital_status,
       trim(coalesce(occupation, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS occupation,
       trim(coalesce(relationship, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS relationship,
       trim(coalesce(race, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS race,
       trim(coalesce(sex, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sex,
       trim(coalesce(native_country, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS native_country
FROM inference_log
