WITH payments AS (
  SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS day,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS amount
  FROM installments_payments),
instalments AS (
  SELECT SK_ID_PREV, SK_ID_CURR, DAYS_INSTALMENT, coalesce(AMT_INSTALMENT, 0) AS owed, coalesce(sum(amount), 0) AS paid, max(day) AS last_day
  FROM payments GROUP BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT)
SELECT i.SK_ID_PREV, i.SK_ID_CURR, any_value(a.NAME_CONTRACT_TYPE) AS NAME_CONTRACT_TYPE, any_value(a.AMT_CREDIT) AS AMT_CREDIT,
       count(*) AS instalments, count(*) FILTER (last_day > DAYS_INSTALMENT) AS late_instalments,
       round(sum(owed), 3) AS due, round(sum(paid), 3) AS paid, round(sum(greatest(owed - paid, 0)), 3) AS shortfall, max(last_day) AS last_payment_day
FROM instalments i LEFT JOIN previous_application a ON a.SK_ID_PREV = i.SK_ID_PREV GROUP BY i.SK_ID_PREV, i.SK_ID_CURR
