SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS INSTAL_COUNT
FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
