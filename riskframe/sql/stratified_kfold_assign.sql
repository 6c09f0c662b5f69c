WITH h AS (SELECT SK_ID_CURR, TARGET,
                  CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS BIGINT) AS h
           FROM application_train)
SELECT SK_ID_CURR, CAST(TARGET AS INTEGER) AS label,
       CAST((row_number() OVER (PARTITION BY TARGET ORDER BY h, SK_ID_CURR) - 1) % 5 + 1 AS INTEGER) AS fold
FROM h
