WITH apps AS (SELECT SK_ID_CURR, TARGET FROM application_train
              UNION ALL SELECT SK_ID_CURR, CAST(NULL AS INTEGER) FROM application_test),
b AS (SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n FROM previous_application GROUP BY SK_ID_CURR),
s AS (SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n FROM pos_cash_balance GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n FROM installments_payments GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, CAST(a.TARGET AS INTEGER) AS TARGET, b.n AS BURO_COUNT, p.n AS PREV_COUNT, s.n AS POS_COUNT,
       i.n AS INSTAL_COUNT, c.n AS CC_COUNT
FROM apps a
LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR LEFT JOIN i ON a.SK_ID_CURR = i.SK_ID_CURR
LEFT JOIN c ON a.SK_ID_CURR = c.SK_ID_CURR
