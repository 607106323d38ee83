-- Stored rows and distinct ids per model version, plus the total.
SELECT model_version, count(*) AS stored_rows, count(DISTINCT id) AS logged_rows
FROM inference_log GROUP BY GROUPING SETS ((model_version), ())
