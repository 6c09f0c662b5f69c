-- Numeric columns of the declared applicant schema; the table has 39 columns.
WITH s AS (
  SELECT 'SK_ID_CURR' AS "column", min(CASE WHEN isnan(CAST(SK_ID_CURR AS DOUBLE)) THEN NULL ELSE CAST(SK_ID_CURR AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(SK_ID_CURR AS DOUBLE)) THEN NULL ELSE CAST(SK_ID_CURR AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(SK_ID_CURR AS DOUBLE)) THEN NULL ELSE CAST(SK_ID_CURR AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'TARGET' AS "column", min(CASE WHEN isnan(CAST(TARGET AS DOUBLE)) THEN NULL ELSE CAST(TARGET AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(TARGET AS DOUBLE)) THEN NULL ELSE CAST(TARGET AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(TARGET AS DOUBLE)) THEN NULL ELSE CAST(TARGET AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'CNT_CHILDREN' AS "column", min(CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'AMT_INCOME_TOTAL' AS "column", min(CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'AMT_CREDIT' AS "column", min(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'AMT_ANNUITY' AS "column", min(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'AMT_GOODS_PRICE' AS "column", min(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'REGION_POPULATION_RELATIVE' AS "column", min(CASE WHEN isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DAYS_BIRTH' AS "column", min(CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DAYS_EMPLOYED' AS "column", min(CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DAYS_REGISTRATION' AS "column", min(CASE WHEN isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DAYS_ID_PUBLISH' AS "column", min(CASE WHEN isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'OWN_CAR_AGE' AS "column", min(CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'CNT_FAM_MEMBERS' AS "column", min(CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'REGION_RATING_CLIENT' AS "column", min(CASE WHEN isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'REGION_RATING_CLIENT_W_CITY' AS "column", min(CASE WHEN isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'HOUR_APPR_PROCESS_START' AS "column", min(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_1' AS "column", min(CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_2' AS "column", min(CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_3' AS "column", min(CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", min(CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", min(CASE WHEN isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'OBS_60_CNT_SOCIAL_CIRCLE' AS "column", min(CASE WHEN isnan(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DEF_60_CNT_SOCIAL_CIRCLE' AS "column", min(CASE WHEN isnan(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", min(CASE WHEN isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS "column", min(CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", min(CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS min, max(CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS max, CAST(count(CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS BIGINT) AS non_null FROM application_train
)
SELECT s.*, (SELECT CAST(count(*) AS BIGINT) FROM application_train) AS rows,
       CAST(39 AS BIGINT) AS columns
FROM s
