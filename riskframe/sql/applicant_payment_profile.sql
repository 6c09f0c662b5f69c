WITH inst AS (
  WITH p AS (
    SELECT SK_ID_CURR, CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION,
           CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT, CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT, CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
    FROM installments_payments WHERE SK_ID_CURR IS NOT NULL),
  r AS (
    SELECT *,
           CASE WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT > 0 THEN 30000.0
                WHEN AMT_INSTALMENT = 0 THEN NULL ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_PERC,
           AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS DPD,
           CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS DBD
    FROM p)
  SELECT SK_ID_CURR,
         CAST(count(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
         CAST(max(DPD) AS DOUBLE) AS INSTAL_DPD_MAX,
         avg(DPD) AS INSTAL_DPD_MEAN,
         coalesce(sum(DPD), 0.0) AS INSTAL_DPD_SUM,
         CAST(max(DBD) AS DOUBLE) AS INSTAL_DBD_MAX,
         avg(DBD) AS INSTAL_DBD_MEAN,
         coalesce(sum(DBD), 0.0) AS INSTAL_DBD_SUM,
         CAST(max(PAYMENT_PERC) AS DOUBLE) AS INSTAL_PAYMENT_PERC_MAX,
         avg(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MEAN,
         coalesce(sum(PAYMENT_PERC), 0.0) AS INSTAL_PAYMENT_PERC_SUM,
         var_samp(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_VAR,
         CAST(max(PAYMENT_DIFF) AS DOUBLE) AS INSTAL_PAYMENT_DIFF_MAX,
         avg(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MEAN,
         coalesce(sum(PAYMENT_DIFF), 0.0) AS INSTAL_PAYMENT_DIFF_SUM,
         var_samp(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_VAR,
         CAST(max(AMT_INSTALMENT) AS DOUBLE) AS INSTAL_AMT_INSTALMENT_MAX,
         avg(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MEAN,
         coalesce(sum(AMT_INSTALMENT), 0.0) AS INSTAL_AMT_INSTALMENT_SUM,
         CAST(min(AMT_PAYMENT) AS DOUBLE) AS INSTAL_AMT_PAYMENT_MIN,
         CAST(max(AMT_PAYMENT) AS DOUBLE) AS INSTAL_AMT_PAYMENT_MAX,
         avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN,
         coalesce(sum(AMT_PAYMENT), 0.0) AS INSTAL_AMT_PAYMENT_SUM,
         CAST(max(DAYS_ENTRY_PAYMENT) AS DOUBLE) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX,
         avg(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
         coalesce(sum(DAYS_ENTRY_PAYMENT), 0.0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
         CAST(count(*) AS BIGINT) AS INSTAL_COUNT
  FROM r GROUP BY SK_ID_CURR
),
apps AS (SELECT SK_ID_CURR, TARGET FROM application_train UNION ALL SELECT SK_ID_CURR, CAST(NULL AS INTEGER) FROM application_test)
SELECT a.SK_ID_CURR, CAST(a.TARGET AS INTEGER) AS TARGET, i.INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE, i.INSTAL_DPD_MAX, i.INSTAL_DPD_MEAN, i.INSTAL_DPD_SUM, i.INSTAL_DBD_MAX, i.INSTAL_DBD_MEAN, i.INSTAL_DBD_SUM, i.INSTAL_PAYMENT_PERC_MAX, i.INSTAL_PAYMENT_PERC_MEAN, i.INSTAL_PAYMENT_PERC_SUM, i.INSTAL_PAYMENT_PERC_VAR, i.INSTAL_PAYMENT_DIFF_MAX, i.INSTAL_PAYMENT_DIFF_MEAN, i.INSTAL_PAYMENT_DIFF_SUM, i.INSTAL_PAYMENT_DIFF_VAR, i.INSTAL_AMT_INSTALMENT_MAX, i.INSTAL_AMT_INSTALMENT_MEAN, i.INSTAL_AMT_INSTALMENT_SUM, i.INSTAL_AMT_PAYMENT_MIN, i.INSTAL_AMT_PAYMENT_MAX, i.INSTAL_AMT_PAYMENT_MEAN, i.INSTAL_AMT_PAYMENT_SUM, i.INSTAL_DAYS_ENTRY_PAYMENT_MAX, i.INSTAL_DAYS_ENTRY_PAYMENT_MEAN, i.INSTAL_DAYS_ENTRY_PAYMENT_SUM, i.INSTAL_COUNT
FROM apps a LEFT JOIN inst i ON a.SK_ID_CURR = i.SK_ID_CURR
