SELECT SK_ID_CURR,
       CAST(min(AMT_ANNUITY) AS DOUBLE) AS PREV_AMT_ANNUITY_MIN, CAST(max(AMT_ANNUITY) AS DOUBLE) AS PREV_AMT_ANNUITY_MAX,
       avg(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MEAN,
       CAST(min(AMT_APPLICATION) AS DOUBLE) AS PREV_AMT_APPLICATION_MIN,
       CAST(max(AMT_APPLICATION) AS DOUBLE) AS PREV_AMT_APPLICATION_MAX, avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       CAST(min(AMT_CREDIT) AS DOUBLE) AS PREV_AMT_CREDIT_MIN, CAST(max(AMT_CREDIT) AS DOUBLE) AS PREV_AMT_CREDIT_MAX,
       avg(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
       CAST(min(DAYS_DECISION) AS DOUBLE) AS PREV_DAYS_DECISION_MIN, CAST(max(DAYS_DECISION) AS DOUBLE) AS PREV_DAYS_DECISION_MAX,
       avg(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN,
       avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN, coalesce(sum(CNT_PAYMENT), 0.0) AS PREV_CNT_PAYMENT_SUM,
       coalesce(sum(AMT_DOWN_PAYMENT), 0.0) AS PREV_AMT_DOWN_PAYMENT_SUM, var_samp(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_VAR
FROM (SELECT SK_ID_CURR, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
             CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
             DAYS_DECISION, CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS CNT_PAYMENT,
             CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END AS AMT_DOWN_PAYMENT
      FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
GROUP BY SK_ID_CURR
