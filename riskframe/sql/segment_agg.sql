WITH b AS (SELECT SK_ID_CURR, CREDIT_ACTIVE, DAYS_CREDIT, CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS s,
                  CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS d, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS a
           FROM bureau WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR,
       avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END) AS ACTIVE_DAYS_CREDIT_MEAN,
       CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
            THEN coalesce(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN s END), 0.0) END AS ACTIVE_AMT_CREDIT_SUM_SUM,
       CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
            THEN coalesce(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN d END), 0.0) END AS ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
       max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN a END) AS ACTIVE_AMT_ANNUITY_MAX,
       avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END) AS CLOSED_DAYS_CREDIT_MEAN,
       CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0
            THEN coalesce(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN s END), 0.0) END AS CLOSED_AMT_CREDIT_SUM_SUM,
       CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0
            THEN coalesce(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN d END), 0.0) END AS CLOSED_AMT_CREDIT_SUM_DEBT_SUM,
       max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN a END) AS CLOSED_AMT_ANNUITY_MAX
FROM b GROUP BY SK_ID_CURR
