SELECT SK_ID_CURR,
       CAST(min(CAST(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_MONTHS_BALANCE_MIN,
       CAST(max(CAST(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_MONTHS_BALANCE_MAX,
       avg(CAST(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END AS DOUBLE)) AS POS_MONTHS_BALANCE_MEAN,
       coalesce(sum(CAST(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END AS DOUBLE)), 0.0) AS POS_MONTHS_BALANCE_SUM,
       var_samp(CAST(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END AS DOUBLE)) AS POS_MONTHS_BALANCE_VAR,
       CAST(min(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_CNT_INSTALMENT_MIN,
       CAST(max(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_CNT_INSTALMENT_MAX,
       avg(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT AS DOUBLE) END AS DOUBLE)) AS POS_CNT_INSTALMENT_MEAN,
       coalesce(sum(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT AS DOUBLE) END AS DOUBLE)), 0.0) AS POS_CNT_INSTALMENT_SUM,
       var_samp(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT AS DOUBLE) END AS DOUBLE)) AS POS_CNT_INSTALMENT_VAR,
       CAST(min(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_CNT_INSTALMENT_FUTURE_MIN,
       CAST(max(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_CNT_INSTALMENT_FUTURE_MAX,
       avg(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END AS DOUBLE)) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
       coalesce(sum(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END AS DOUBLE)), 0.0) AS POS_CNT_INSTALMENT_FUTURE_SUM,
       var_samp(CAST(CASE WHEN isnan(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END AS DOUBLE)) AS POS_CNT_INSTALMENT_FUTURE_VAR,
       CAST(min(CAST(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_SK_DPD_MIN,
       CAST(max(CAST(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_SK_DPD_MAX,
       avg(CAST(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END AS DOUBLE)) AS POS_SK_DPD_MEAN,
       coalesce(sum(CAST(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END AS DOUBLE)), 0.0) AS POS_SK_DPD_SUM,
       var_samp(CAST(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END AS DOUBLE)) AS POS_SK_DPD_VAR,
       CAST(min(CAST(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_SK_DPD_DEF_MIN,
       CAST(max(CAST(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END AS DOUBLE)) AS DOUBLE) AS POS_SK_DPD_DEF_MAX,
       avg(CAST(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END AS DOUBLE)) AS POS_SK_DPD_DEF_MEAN,
       coalesce(sum(CAST(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END AS DOUBLE)), 0.0) AS POS_SK_DPD_DEF_SUM,
       var_samp(CAST(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END AS DOUBLE)) AS POS_SK_DPD_DEF_VAR,
       CAST(count(*) AS BIGINT) AS POS_COUNT
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
