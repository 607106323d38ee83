-- The raw extract with its label encoded as 0/1; feature values untouched.
SELECT age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, CASE WHEN replace(trim("class", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '.', '') = '>50K' THEN 1 ELSE 0 END AS income FROM census_raw
