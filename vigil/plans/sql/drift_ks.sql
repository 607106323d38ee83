-- Two-sample KS statistic and asymptotic p-value per numeric column.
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
           FROM cells GROUP BY "column", value),
nums AS (SELECT "column", CAST(value AS DOUBLE) AS v, n_ref, n_cur FROM counts
         WHERE "column" IN ('age','education_num','capital_gain','capital_loss','hours_per_week')),
tot AS (SELECT "column", sum(n_ref) AS nr, sum(n_cur) AS nc FROM nums GROUP BY "column"),
cdf AS (SELECT n."column", nr, nc,
               abs(sum(n_ref) OVER (PARTITION BY n."column" ORDER BY v) / nr
                   - sum(n_cur) OVER (PARTITION BY n."column" ORDER BY v) / nc) AS gap
        FROM nums n JOIN tot USING ("column") WHERE nr > 0 AND nc > 0),
st AS (SELECT "column", max(gap) AS d, any_value(nr) AS nr, any_value(nc) AS nc FROM cdf GROUP BY "column"),
px AS (SELECT "column", d, d * sqrt(nr * nc / (nr + nc)) AS x FROM st),
pv AS (SELECT "column", d AS statistic,
         CASE WHEN d = 0 THEN 1.0
              WHEN x < 1.18 THEN least(1.0, greatest(0.0, 1 - sqrt(2 * pi()) / x *
                   list_sum([exp(-((2 * j - 1) ** 2) * pi() ** 2 / (8 * x * x)) FOR j IN range(1, 50)])))
              ELSE least(1.0, greatest(0.0, 2 * list_sum([(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * j * j * x * x)
                                                          FOR j IN range(1, 200)])))
         END AS p_value FROM px)
SELECT "column", statistic, p_value, p_value <= 0.05 AS drifted FROM pv
