WITH b AS (
  SELECT SK_ID_BUREAU,
         CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS e, CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END AS f,
         CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS o, CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS s,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS d, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS a
  FROM bureau)
SELECT SK_ID_BUREAU,
       CASE WHEN e < -20000 THEN NULL ELSE e END AS DAYS_CREDIT_ENDDATE,
       CASE WHEN f < -4000 THEN NULL ELSE f END AS DAYS_ENDDATE_FACT,
       CASE WHEN o > 10000000 THEN NULL ELSE o END AS AMT_CREDIT_MAX_OVERDUE,
       CASE WHEN s > 10000000 THEN NULL ELSE s END AS AMT_CREDIT_SUM,
       CASE WHEN d < 0 THEN 0.0 WHEN d > 50000000 THEN NULL ELSE d END AS AMT_CREDIT_SUM_DEBT,
       CASE WHEN a > 10000000 THEN NULL ELSE a END AS AMT_ANNUITY
FROM b
