WITH m AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
                  CAST(count(*) AS BIGINT) AS MONTHS_BALANCE_SIZE
           FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU)
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, m.MONTHS_BALANCE_MIN, m.MONTHS_BALANCE_MAX, m.MONTHS_BALANCE_SIZE
FROM bureau b LEFT JOIN m ON b.SK_ID_BUREAU = m.SK_ID_BUREAU
