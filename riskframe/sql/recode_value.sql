SELECT SK_ID_CURR,
       CAST(CASE WHEN REGION_RATING_CLIENT_W_CITY = -1 THEN 2 ELSE REGION_RATING_CLIENT_W_CITY END AS BIGINT)
         AS REGION_RATING_CLIENT_W_CITY
FROM application_test
