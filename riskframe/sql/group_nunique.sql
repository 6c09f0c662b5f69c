SELECT SK_ID_CURR, CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS LOANS,
       CAST(count(DISTINCT CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) AS BIGINT) AS VERSIONS
FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
