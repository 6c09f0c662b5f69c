WITH m AS (SELECT CAST(count(*) - count(COLUMNS(*)) AS BIGINT) FROM application_train),
n AS (SELECT count(*) AS total FROM application_train),
u AS (UNPIVOT m ON COLUMNS(*) INTO NAME "column" VALUE missing)
SELECT CAST(row_number() OVER (ORDER BY missing * 100.0 / total DESC, "column") AS INTEGER) AS rank,
       "column", missing, round_even(missing * 100.0 / total * 10, 0) / 10 AS percent
FROM u, n WHERE missing > 0
ORDER BY rank
