SELECT SK_ID_BUREAU,
       CASE WHEN d < 0 THEN 0.0 ELSE d END AS AMT_CREDIT_SUM_DEBT
FROM (SELECT SK_ID_BUREAU, CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS d FROM bureau)
