-- Typed feature rows from raw JSON request bodies with serving defaults for absent fields.
WITH o AS (SELECT * FROM prediction_requests WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT request_id, received_at, endpoint,
  json_type(body, '$.age') AS age__t, CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.age') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.age') AS DOUBLE)) AND TRY_CAST(json_extract_string(body, '$.age') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(body, '$.age') AS DOUBLE) AS INTEGER) WHEN json_type(body, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.age'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.age') AS INTEGER) END AS age__v,
  json_type(body, '$.workclass') AS workclass__t, CASE WHEN json_type(body, '$.workclass') = 'VARCHAR' THEN json_extract_string(body, '$.workclass') END AS workclass__v,
  json_type(body, '$.fnlwgt') AS fnlwgt__t, CASE WHEN json_type(body, '$.fnlwgt') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.fnlwgt') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.fnlwgt') AS DOUBLE)) AND TRY_CAST(json_extract_string(body, '$.fnlwgt') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(body, '$.fnlwgt') AS DOUBLE) AS INTEGER) WHEN json_type(body, '$.fnlwgt') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.fnlwgt'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.fnlwgt') AS INTEGER) END AS fnlwgt__v,
  json_type(body, '$.education') AS education__t, CASE WHEN json_type(body, '$.education') = 'VARCHAR' THEN json_extract_string(body, '$.education') END AS education__v,
  json_type(body, '$.education_num') AS education_num__t, CASE WHEN json_type(body, '$.education_num') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.education_num') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.education_num') AS DOUBLE)) AND TRY_CAST(json_extract_string(body, '$.education_num') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(body, '$.education_num') AS DOUBLE) AS INTEGER) WHEN json_type(body, '$.education_num') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.education_num'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.education_num') AS INTEGER) END AS education_num__v,
  json_type(body, '$.marital_status') AS marital_status__t, CASE WHEN json_type(body, '$.marital_status') = 'VARCHAR' THEN json_extract_string(body, '$.marital_status') END AS marital_status__v,
  json_type(body, '$.occupation') AS occupation__t, CASE WHEN json_type(body, '$.occupation') = 'VARCHAR' THEN json_extract_string(body, '$.occupation') END AS occupation__v,
  json_type(body, '$.relationship') AS relationship__t, CASE WHEN json_type(body, '$.relationship') = 'VARCHAR' THEN json_extract_string(body, '$.relationship') END AS relationship__v,
  json_type(body, '$.race') AS race__t, CASE WHEN json_type(body, '$.race') = 'VARCHAR' THEN json_extract_string(body, '$.race') END AS race__v,
  json_type(body, '$.sex') AS sex__t, CASE WHEN json_type(body, '$.sex') = 'VARCHAR' THEN json_extract_string(body, '$.sex') END AS sex__v,
  json_type(body, '$.capital_gain') AS capital_gain__t, CASE WHEN json_type(body, '$.capital_gain') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.capital_gain') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.capital_gain') AS DOUBLE)) AND TRY_CAST(json_extract_string(body, '$.capital_gain') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(body, '$.capital_gain') AS DOUBLE) AS INTEGER) WHEN json_type(body, '$.capital_gain') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.capital_gain'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.capital_gain') AS INTEGER) END AS capital_gain__v,
  json_type(body, '$.capital_loss') AS capital_loss__t, CASE WHEN json_type(body, '$.capital_loss') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.capital_loss') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.capital_loss') AS DOUBLE)) AND TRY_CAST(json_extract_string(body, '$.capital_loss') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(body, '$.capital_loss') AS DOUBLE) AS INTEGER) WHEN json_type(body, '$.capital_loss') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.capital_loss'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.capital_loss') AS INTEGER) END AS capital_loss__v,
  json_type(body, '$.hours_per_week') AS hours_per_week__t, CASE WHEN json_type(body, '$.hours_per_week') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.hours_per_week') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.hours_per_week') AS DOUBLE)) AND TRY_CAST(json_extract_string(body, '$.hours_per_week') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(body, '$.hours_per_week') AS DOUBLE) AS INTEGER) WHEN json_type(body, '$.hours_per_week') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.hours_per_week'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.hours_per_week') AS INTEGER) END AS hours_per_week__v,
  json_type(body, '$.native_country') AS native_country__t, CASE WHEN json_type(body, '$.native_country') = 'VARCHAR' THEN json_extract_string(body, '$.native_country') END AS native_country__v
  FROM o)
SELECT request_id, received_at, endpoint,
       age__v AS age,
       CASE WHEN workclass__t IS NULL THEN 'Private' ELSE workclass__v END AS workclass,
       CASE WHEN fnlwgt__t IS NULL THEN 0 ELSE fnlwgt__v END AS fnlwgt,
       CASE WHEN education__t IS NULL THEN 'HS-grad' ELSE education__v END AS education,
       CASE WHEN education_num__t IS NULL THEN 9 ELSE education_num__v END AS education_num,
       CASE WHEN marital_status__t IS NULL THEN 'Never-married' ELSE marital_status__v END AS marital_status,
       CASE WHEN occupation__t IS NULL THEN 'Other-service' ELSE occupation__v END AS occupation,
       CASE WHEN relationship__t IS NULL THEN 'Not-in-family' ELSE relationship__v END AS relationship,
       CASE WHEN race__t IS NULL THEN 'White' ELSE race__v END AS race,
       CASE WHEN sex__t IS NULL THEN 'Male' ELSE sex__v END AS sex,
       CASE WHEN capital_gain__t IS NULL THEN 0 ELSE capital_gain__v END AS capital_gain,
       CASE WHEN capital_loss__t IS NULL THEN 0 ELSE capital_loss__v END AS capital_loss,
       CASE WHEN hours_per_week__t IS NULL THEN 40 ELSE hours_per_week__v END AS hours_per_week,
       CASE WHEN native_country__t IS NULL THEN 'United-States' ELSE native_country__v END AS native_country,
       list_sort([x FOR x IN [CASE WHEN age__t IS NOT NULL AND age__t <> 'NULL' AND age__v IS NULL THEN 'age' END, CASE WHEN workclass__t IS NOT NULL AND workclass__t <> 'NULL' AND workclass__v IS NULL THEN 'workclass' END, CASE WHEN fnlwgt__t IS NOT NULL AND fnlwgt__t <> 'NULL' AND fnlwgt__v IS NULL THEN 'fnlwgt' END, CASE WHEN education__t IS NOT NULL AND education__t <> 'NULL' AND education__v IS NULL THEN 'education' END, CASE WHEN education_num__t IS NOT NULL AND education_num__t <> 'NULL' AND education_num__v IS NULL THEN 'education_num' END, CASE WHEN marital_status__t IS NOT NULL AND marital_status__t <> 'NULL' AND marital_status__v IS NULL THEN 'marital_status' END, CASE WHEN occupation__t IS NOT NULL AND occupation__t <> 'NULL' AND occupation__v IS NULL THEN 'occupation' END, CASE WHEN relationship__t IS NOT NULL AND relationship__t <> 'NULL' AND relationship__v IS NULL THEN 'relationship' END, CASE WHEN race__t IS NOT NULL AND race__t <> 'NULL' AND race__v IS NULL THEN 'race' END, CASE WHEN sex__t IS NOT NULL AND sex__t <> 'NULL' AND sex__v IS NULL THEN 'sex' END, CASE WHEN capital_gain__t IS NOT NULL AND capital_gain__t <> 'NULL' AND capital_gain__v IS NULL THEN 'capital_gain' END, CASE WHEN capital_loss__t IS NOT NULL AND capital_loss__t <> 'NULL' AND capital_loss__v IS NULL THEN 'capital_loss' END, CASE WHEN hours_per_week__t IS NOT NULL AND hours_per_week__t <> 'NULL' AND hours_per_week__v IS NULL THEN 'hours_per_week' END, CASE WHEN native_country__t IS NOT NULL AND native_country__t <> 'NULL' AND native_country__v IS NULL THEN 'native_country' END] IF x IS NOT NULL]) AS bad_fields
FROM p
