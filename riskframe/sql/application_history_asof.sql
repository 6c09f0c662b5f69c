WITH pay AS (
  SELECT SK_ID_CURR, DAYS_ENTRY_PAYMENT AS day, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS amount
  FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND NOT isnan(DAYS_ENTRY_PAYMENT)),
paid AS (
  SELECT p.SK_ID_PREV, count(*) AS payments, count(*) FILTER (delay > 0 AND NOT isnan(delay)) AS late, sum(amount) AS paid,
         max(delay) FILTER (delay > 0 AND NOT isnan(delay)) AS worst
  FROM previous_application p JOIN pay ON pay.SK_ID_CURR = p.SK_ID_CURR AND pay.day < p.DAYS_DECISION GROUP BY ALL),
applied AS (
  SELECT p.SK_ID_PREV, count(*) AS applications, count(*) FILTER (o.NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM previous_application p JOIN previous_application o ON o.SK_ID_CURR = p.SK_ID_CURR AND o.DAYS_DECISION < p.DAYS_DECISION GROUP BY ALL),
borrowed AS (
  SELECT p.SK_ID_PREV, count(*) AS credits
  FROM previous_application p JOIN bureau b ON b.SK_ID_CURR = p.SK_ID_CURR AND b.DAYS_CREDIT < p.DAYS_DECISION GROUP BY ALL)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, coalesce(applications, 0) AS applications_before, coalesce(refused, 0) AS refused_before,
       coalesce(credits, 0) AS credits_before, coalesce(payments, 0) AS payments_before, coalesce(late, 0) AS late_before,
       coalesce(paid, 0.0) AS paid_before, coalesce(worst, 0.0) AS worst_delay
FROM previous_application LEFT JOIN paid USING (SK_ID_PREV) LEFT JOIN applied USING (SK_ID_PREV) LEFT JOIN borrowed USING (SK_ID_PREV)
