SELECT SK_ID_CURR, CAST(TARGET AS INTEGER) AS TARGET,
       CASE WHEN TARGET IS NOT NULL THEN 'train' ELSE 'score' END AS split
FROM (SELECT SK_ID_CURR, TARGET FROM application_train
      UNION ALL SELECT SK_ID_CURR, CAST(NULL AS INTEGER) FROM application_test)
