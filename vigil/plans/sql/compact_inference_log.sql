-- The inference log once per id with the UTC event date.
SELECT DISTINCT ON (id) id, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, age, workclass, education,
       education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week,
       native_country, prediction, prediction_proba, model_version, request_id
FROM inference_log
