WITH p AS (SELECT SK_ID_PREV, CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS a, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS c
           FROM previous_application)
SELECT SK_ID_PREV,
       CASE WHEN c = 0 AND a > 0 THEN 100.0 WHEN c = 0 THEN NULL ELSE a / c END AS APP_CREDIT_PERC
FROM p
