SELECT SK_ID_CURR,
       CAST(REGION_RATING_CLIENT AS VARCHAR) AS REGION_RATING_CLIENT,
       CAST(REGION_RATING_CLIENT_W_CITY AS VARCHAR) AS REGION_RATING_CLIENT_W_CITY,
       CAST(HOUR_APPR_PROCESS_START AS VARCHAR) AS HOUR_APPR_PROCESS_START
FROM (SELECT SK_ID_CURR, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START FROM application_train
      UNION ALL
      SELECT SK_ID_CURR, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START FROM application_test)
