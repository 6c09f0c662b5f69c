WITH g AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END - CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS gap
  FROM installments_payments)
SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       CASE WHEN gap > 0 THEN gap ELSE 0.0 END AS DPD,
       CASE WHEN -gap > 0 THEN -gap ELSE 0.0 END AS DBD
FROM g
