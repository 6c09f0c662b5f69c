WITH tr AS (SELECT SK_ID_CURR, CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY, CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS AMT_GOODS_PRICE, CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END AS OWN_CAR_AGE, CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS CNT_FAM_MEMBERS, CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS EXT_SOURCE_1, CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS EXT_SOURCE_2, CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS EXT_SOURCE_3, CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS OBS_30_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED FROM application_train),
te AS (SELECT SK_ID_CURR, CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY, CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS AMT_GOODS_PRICE, CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END AS OWN_CAR_AGE, CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS CNT_FAM_MEMBERS, CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS EXT_SOURCE_1, CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS EXT_SOURCE_2, CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS EXT_SOURCE_3, CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS OBS_30_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED FROM application_test),
allr AS (SELECT * FROM tr UNION ALL SELECT * FROM te),
med AS (SELECT median(AMT_ANNUITY) AS AMT_ANNUITY, median(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE, median(OWN_CAR_AGE) AS OWN_CAR_AGE, median(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS, median(EXT_SOURCE_1) AS EXT_SOURCE_1, median(EXT_SOURCE_2) AS EXT_SOURCE_2, median(EXT_SOURCE_3) AS EXT_SOURCE_3, median(OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE, median(AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR, median(DAYS_EMPLOYED) AS DAYS_EMPLOYED FROM tr)
SELECT a.SK_ID_CURR, coalesce(a.AMT_ANNUITY, m.AMT_ANNUITY) AS AMT_ANNUITY, coalesce(a.AMT_GOODS_PRICE, m.AMT_GOODS_PRICE) AS AMT_GOODS_PRICE, coalesce(a.OWN_CAR_AGE, m.OWN_CAR_AGE) AS OWN_CAR_AGE, coalesce(a.CNT_FAM_MEMBERS, m.CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS, coalesce(a.EXT_SOURCE_1, m.EXT_SOURCE_1) AS EXT_SOURCE_1, coalesce(a.EXT_SOURCE_2, m.EXT_SOURCE_2) AS EXT_SOURCE_2, coalesce(a.EXT_SOURCE_3, m.EXT_SOURCE_3) AS EXT_SOURCE_3, coalesce(a.OBS_30_CNT_SOCIAL_CIRCLE, m.OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE, coalesce(a.AMT_REQ_CREDIT_BUREAU_YEAR, m.AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR, coalesce(a.DAYS_EMPLOYED, m.DAYS_EMPLOYED) AS DAYS_EMPLOYED
FROM allr a, med m
