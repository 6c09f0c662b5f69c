SELECT SK_ID_CURR,
       CAST(CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS BIGINT) % 5 + 1 AS INTEGER) AS fold
FROM application_train
