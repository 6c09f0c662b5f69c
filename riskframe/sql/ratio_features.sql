WITH a AS (
  SELECT SK_ID_CURR,
         CAST(DAYS_EMPLOYED AS DOUBLE) AS emp, CAST(DAYS_BIRTH AS DOUBLE) AS birth,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS fam, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS ann
  FROM application_train)
SELECT SK_ID_CURR,
       CASE WHEN birth = 0 THEN NULL ELSE emp / birth END AS DAYS_EMPLOYED_PERC,
       CASE WHEN cred = 0 THEN NULL ELSE inc / cred END AS INCOME_CREDIT_PERC,
       CASE WHEN fam = 0 THEN NULL ELSE inc / fam END AS INCOME_PER_PERSON,
       CASE WHEN inc = 0 THEN NULL ELSE ann / inc END AS ANNUITY_INCOME_PERC,
       CASE WHEN cred = 0 THEN NULL ELSE ann / cred END AS PAYMENT_RATE
FROM a
