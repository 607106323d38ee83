-- Value counts of each monitored column in the Production snapshot and last week's traffic.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events WHERE event_time <= TIMESTAMPTZ '2026-08-31 00:00:00+00'),
latest AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_time DESC, event_id DESC) AS rn FROM ev),
prod AS (SELECT max(version) AS v FROM latest WHERE rn = 1 AND stage = 'Production' AND model_name = 'income-classifier'),
r AS (SELECT s.* FROM reference_snapshot s JOIN prod ON s.model_version = CAST(prod.v AS VARCHAR)),
c AS (SELECT DISTINCT ON (id) * FROM inference_log
      WHERE "timestamp" >= TIMESTAMPTZ '2026-08-24 00:00:00+00' AND NOT starts_with(model_version, 'shadow-')),
cells AS (
  UNPIVOT (SELECT 'ref' AS side, CAST(age AS VARCHAR) AS age, workclass, education, CAST(education_num AS VARCHAR) AS education_num,
                  marital_status, occupation, relationship, race, sex, CAST(capital_gain AS VARCHAR) AS capital_gain,
                  CAST(capital_loss AS VARCHAR) AS capital_loss, CAST(hours_per_week AS VARCHAR) AS hours_per_week, native_country FROM r
           UNION ALL
           SELECT 'cur', CAST(age AS VARCHAR), workclass, education, CAST(education_num AS VARCHAR), marital_status, occupation,
                  relationship, race, sex, CAST(capital_gain AS VARCHAR), CAST(capital_loss AS VARCHAR), CAST(hours_per_week AS VARCHAR),
                  native_country FROM c)
  ON age, workclass, education, education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss,
     hours_per_week, native_country INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) FILTER (WHERE side = 'ref') AS n_ref, count(*) FILTER (WHERE side = 'cur') AS n_cur
           FROM cells GROUP BY "column", value)
SELECT "column", value, n_ref, n_cur FROM counts
