-- Integer and floating columns of the declared applicant schema.
WITH r AS (
  SELECT 'SK_ID_CURR' AS "column", CAST(min(SK_ID_CURR) AS BIGINT) AS lo, CAST(max(SK_ID_CURR) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'TARGET' AS "column", CAST(min(TARGET) AS BIGINT) AS lo, CAST(max(TARGET) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'CNT_CHILDREN' AS "column", CAST(min(CNT_CHILDREN) AS BIGINT) AS lo, CAST(max(CNT_CHILDREN) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'AMT_INCOME_TOTAL', NULL, NULL, FALSE
  UNION ALL SELECT 'AMT_CREDIT', NULL, NULL, FALSE
  UNION ALL SELECT 'AMT_ANNUITY', NULL, NULL, FALSE
  UNION ALL SELECT 'AMT_GOODS_PRICE', NULL, NULL, FALSE
  UNION ALL SELECT 'REGION_POPULATION_RELATIVE', NULL, NULL, FALSE
  UNION ALL SELECT 'DAYS_BIRTH' AS "column", CAST(min(DAYS_BIRTH) AS BIGINT) AS lo, CAST(max(DAYS_BIRTH) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'DAYS_EMPLOYED' AS "column", CAST(min(DAYS_EMPLOYED) AS BIGINT) AS lo, CAST(max(DAYS_EMPLOYED) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'DAYS_REGISTRATION', NULL, NULL, FALSE
  UNION ALL SELECT 'DAYS_ID_PUBLISH' AS "column", CAST(min(DAYS_ID_PUBLISH) AS BIGINT) AS lo, CAST(max(DAYS_ID_PUBLISH) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'OWN_CAR_AGE', NULL, NULL, FALSE
  UNION ALL SELECT 'CNT_FAM_MEMBERS', NULL, NULL, FALSE
  UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column", CAST(min(REGION_RATING_CLIENT) AS BIGINT) AS lo, CAST(max(REGION_RATING_CLIENT) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'REGION_RATING_CLIENT_W_CITY' AS "column", CAST(min(REGION_RATING_CLIENT_W_CITY) AS BIGINT) AS lo, CAST(max(REGION_RATING_CLIENT_W_CITY) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'HOUR_APPR_PROCESS_START' AS "column", CAST(min(HOUR_APPR_PROCESS_START) AS BIGINT) AS lo, CAST(max(HOUR_APPR_PROCESS_START) AS BIGINT) AS hi, TRUE AS is_int FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_1', NULL, NULL, FALSE
  UNION ALL SELECT 'EXT_SOURCE_2', NULL, NULL, FALSE
  UNION ALL SELECT 'EXT_SOURCE_3', NULL, NULL, FALSE
  UNION ALL SELECT 'OBS_30_CNT_SOCIAL_CIRCLE', NULL, NULL, FALSE
  UNION ALL SELECT 'DEF_30_CNT_SOCIAL_CIRCLE', NULL, NULL, FALSE
  UNION ALL SELECT 'OBS_60_CNT_SOCIAL_CIRCLE', NULL, NULL, FALSE
  UNION ALL SELECT 'DEF_60_CNT_SOCIAL_CIRCLE', NULL, NULL, FALSE
  UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE', NULL, NULL, FALSE
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_QRT', NULL, NULL, FALSE
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR', NULL, NULL, FALSE
)
SELECT "column", CASE WHEN is_int THEN CASE WHEN lo IS NULL OR hi IS NULL THEN 'int'
            WHEN lo > -128 AND hi < 127 THEN 'tinyint'
            WHEN lo > -32768 AND hi < 32767 THEN 'smallint'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int'
            ELSE 'bigint' END ELSE 'float' END AS spark_type
FROM r
