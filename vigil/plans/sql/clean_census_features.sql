-- Cleaned census rows: filled, stripped categories; numbers truncated to int (0 when missing).
SELECT CASE WHEN age IS NULL OR isnan(age) OR isinf(age) THEN 0 ELSE CAST(trunc(age) AS INTEGER) END AS age,
       trim(coalesce(workclass, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS workclass,
       CASE WHEN fnlwgt IS NULL OR isnan(fnlwgt) OR isinf(fnlwgt) THEN 0 ELSE CAST(trunc(fnlwgt) AS INTEGER) END AS fnlwgt,
       trim(coalesce(education, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS education,
       CASE WHEN education_num IS NULL OR isnan(education_num) OR isinf(education_num) THEN 0 ELSE CAST(trunc(education_num) AS INTEGER) END AS education_num,
       trim(coalesce(marital_status, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS marital_status,
       trim(coalesce(occupation, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS occupation,
       trim(coalesce(relationship, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS relationship,
       trim(coalesce(race, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS race,
       trim(coalesce(sex, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sex,
       CASE WHEN capital_gain IS NULL OR isnan(capital_gain) OR isinf(capital_gain) THEN 0 ELSE CAST(trunc(capital_gain) AS INTEGER) END AS capital_gain,
       CASE WHEN capital_loss IS NULL OR isnan(capital_loss) OR isinf(capital_loss) THEN 0 ELSE CAST(trunc(capital_loss) AS INTEGER) END AS capital_loss,
       CASE WHEN hours_per_week IS NULL OR isnan(hours_per_week) OR isinf(hours_per_week) THEN 0 ELSE CAST(trunc(hours_per_week) AS INTEGER) END AS hours_per_week,
       trim(coalesce(native_country, 'Unknown'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS native_country,
       CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income
FROM census_raw
