-- Production rows of the last 7 days before 2026-08-31 (inclusive cut-off), each id once.
SELECT DISTINCT ON (id) id, age, workclass, education, education_num, marital_status, occupation, relationship, race, sex,
       capital_gain, capital_loss, hours_per_week, native_country
FROM inference_log
WHERE "timestamp" >= TIMESTAMPTZ '2026-08-24 00:00:00+00' AND NOT starts_with(model_version, 'shadow-')
