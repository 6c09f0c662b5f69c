WITH tr AS (SELECT SK_ID_CURR, CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY, CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS AMT_GOODS_PRICE, CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END AS OWN_CAR_AGE, CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS CNT_FAM_MEMBERS, CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS EXT_SOURCE_1, CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS EXT_SOURCE_2, CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS EXT_SOURCE_3, CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS OBS_30_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED FROM application_train),
te AS (SELECT SK_ID_CURR, CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY, CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS AMT_GOODS_PRICE, CASE WHEN isnan(CAST(OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END AS OWN_CAR_AGE, CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS CNT_FAM_MEMBERS, CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS EXT_SOURCE_1, CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS EXT_SOURCE_2, CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS EXT_SOURCE_3, CASE WHEN isnan(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END AS OBS_30_CNT_SOCIAL_CIRCLE, CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(nullif(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED FROM application_test),
allr AS (SELECT * FROM tr UNION ALL SELECT * FROM te),
med AS (SELECT median(AMT_ANNUITY) AS AMT_ANNUITY, median(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE, median(OWN_CAR_AGE) AS OWN_CAR_AGE, median(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS, median(EXT_SOURCE_1) AS EXT_SOURCE_1, median(EXT_SOURCE_2) AS EXT_SOURCE_2, median(EXT_SOURCE_3) AS EXT_SOURCE_3, median(OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE, median(AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR, median(DAYS_EMPLOYED) AS DAYS_EMPLOYED FROM tr),
filled AS (SELECT a.SK_ID_CURR, (a.SK_ID_CURR IN (SELECT SK_ID_CURR FROM tr)) AS is_train, coalesce(a.AMT_ANNUITY, m.AMT_ANNUITY) AS AMT_ANNUITY, coalesce(a.AMT_GOODS_PRICE, m.AMT_GOODS_PRICE) AS AMT_GOODS_PRICE, coalesce(a.OWN_CAR_AGE, m.OWN_CAR_AGE) AS OWN_CAR_AGE, coalesce(a.CNT_FAM_MEMBERS, m.CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS, coalesce(a.EXT_SOURCE_1, m.EXT_SOURCE_1) AS EXT_SOURCE_1, coalesce(a.EXT_SOURCE_2, m.EXT_SOURCE_2) AS EXT_SOURCE_2, coalesce(a.EXT_SOURCE_3, m.EXT_SOURCE_3) AS EXT_SOURCE_3, coalesce(a.OBS_30_CNT_SOCIAL_CIRCLE, m.OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE, coalesce(a.AMT_REQ_CREDIT_BUREAU_YEAR, m.AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR, coalesce(a.DAYS_EMPLOYED, m.DAYS_EMPLOYED) AS DAYS_EMPLOYED FROM allr a, med m),
st AS (SELECT avg(AMT_ANNUITY) AS m_AMT_ANNUITY, stddev_pop(AMT_ANNUITY) AS s_AMT_ANNUITY, avg(AMT_GOODS_PRICE) AS m_AMT_GOODS_PRICE, stddev_pop(AMT_GOODS_PRICE) AS s_AMT_GOODS_PRICE, avg(OWN_CAR_AGE) AS m_OWN_CAR_AGE, stddev_pop(OWN_CAR_AGE) AS s_OWN_CAR_AGE, avg(CNT_FAM_MEMBERS) AS m_CNT_FAM_MEMBERS, stddev_pop(CNT_FAM_MEMBERS) AS s_CNT_FAM_MEMBERS, avg(EXT_SOURCE_1) AS m_EXT_SOURCE_1, stddev_pop(EXT_SOURCE_1) AS s_EXT_SOURCE_1, avg(EXT_SOURCE_2) AS m_EXT_SOURCE_2, stddev_pop(EXT_SOURCE_2) AS s_EXT_SOURCE_2, avg(EXT_SOURCE_3) AS m_EXT_SOURCE_3, stddev_pop(EXT_SOURCE_3) AS s_EXT_SOURCE_3, avg(OBS_30_CNT_SOCIAL_CIRCLE) AS m_OBS_30_CNT_SOCIAL_CIRCLE, stddev_pop(OBS_30_CNT_SOCIAL_CIRCLE) AS s_OBS_30_CNT_SOCIAL_CIRCLE, avg(AMT_REQ_CREDIT_BUREAU_YEAR) AS m_AMT_REQ_CREDIT_BUREAU_YEAR, stddev_pop(AMT_REQ_CREDIT_BUREAU_YEAR) AS s_AMT_REQ_CREDIT_BUREAU_YEAR, avg(DAYS_EMPLOYED) AS m_DAYS_EMPLOYED, stddev_pop(DAYS_EMPLOYED) AS s_DAYS_EMPLOYED FROM filled WHERE is_train)
SELECT f.SK_ID_CURR, CASE WHEN s_AMT_ANNUITY = 0 OR s_AMT_ANNUITY IS NULL THEN f.AMT_ANNUITY - m_AMT_ANNUITY ELSE (f.AMT_ANNUITY - m_AMT_ANNUITY) / s_AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN s_AMT_GOODS_PRICE = 0 OR s_AMT_GOODS_PRICE IS NULL THEN f.AMT_GOODS_PRICE - m_AMT_GOODS_PRICE ELSE (f.AMT_GOODS_PRICE - m_AMT_GOODS_PRICE) / s_AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, CASE WHEN s_OWN_CAR_AGE = 0 OR s_OWN_CAR_AGE IS NULL THEN f.OWN_CAR_AGE - m_OWN_CAR_AGE ELSE (f.OWN_CAR_AGE - m_OWN_CAR_AGE) / s_OWN_CAR_AGE END AS OWN_CAR_AGE, CASE WHEN s_CNT_FAM_MEMBERS = 0 OR s_CNT_FAM_MEMBERS IS NULL THEN f.CNT_FAM_MEMBERS - m_CNT_FAM_MEMBERS ELSE (f.CNT_FAM_MEMBERS - m_CNT_FAM_MEMBERS) / s_CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, CASE WHEN s_EXT_SOURCE_1 = 0 OR s_EXT_SOURCE_1 IS NULL THEN f.EXT_SOURCE_1 - m_EXT_SOURCE_1 ELSE (f.EXT_SOURCE_1 - m_EXT_SOURCE_1) / s_EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN s_EXT_SOURCE_2 = 0 OR s_EXT_SOURCE_2 IS NULL THEN f.EXT_SOURCE_2 - m_EXT_SOURCE_2 ELSE (f.EXT_SOURCE_2 - m_EXT_SOURCE_2) / s_EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN s_EXT_SOURCE_3 = 0 OR s_EXT_SOURCE_3 IS NULL THEN f.EXT_SOURCE_3 - m_EXT_SOURCE_3 ELSE (f.EXT_SOURCE_3 - m_EXT_SOURCE_3) / s_EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN s_OBS_30_CNT_SOCIAL_CIRCLE = 0 OR s_OBS_30_CNT_SOCIAL_CIRCLE IS NULL THEN f.OBS_30_CNT_SOCIAL_CIRCLE - m_OBS_30_CNT_SOCIAL_CIRCLE ELSE (f.OBS_30_CNT_SOCIAL_CIRCLE - m_OBS_30_CNT_SOCIAL_CIRCLE) / s_OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE, CASE WHEN s_AMT_REQ_CREDIT_BUREAU_YEAR = 0 OR s_AMT_REQ_CREDIT_BUREAU_YEAR IS NULL THEN f.AMT_REQ_CREDIT_BUREAU_YEAR - m_AMT_REQ_CREDIT_BUREAU_YEAR ELSE (f.AMT_REQ_CREDIT_BUREAU_YEAR - m_AMT_REQ_CREDIT_BUREAU_YEAR) / s_AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR, CASE WHEN s_DAYS_EMPLOYED = 0 OR s_DAYS_EMPLOYED IS NULL THEN f.DAYS_EMPLOYED - m_DAYS_EMPLOYED ELSE (f.DAYS_EMPLOYED - m_DAYS_EMPLOYED) / s_DAYS_EMPLOYED END AS DAYS_EMPLOYED
FROM filled f, st
