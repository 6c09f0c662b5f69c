WITH all_credits AS (SELECT SK_ID_CURR, nullif(CREDIT_ACTIVE, 'nan') AS CREDIT_ACTIVE FROM bureau),
levels AS (SELECT DISTINCT CREDIT_ACTIVE AS level FROM all_credits WHERE CREDIT_ACTIVE IS NOT NULL),
b AS (SELECT * FROM all_credits WHERE SK_ID_CURR IS NOT NULL),
named AS (
  SELECT b.SK_ID_CURR, l.level, avg(CASE WHEN b.CREDIT_ACTIVE = l.level THEN 1.0 ELSE 0.0 END) AS share
  FROM b, levels l GROUP BY b.SK_ID_CURR, l.level),
missing AS (SELECT SK_ID_CURR, 'nan' AS level, avg(CASE WHEN CREDIT_ACTIVE IS NULL THEN 1.0 ELSE 0.0 END) AS share
            FROM b GROUP BY SK_ID_CURR)
SELECT * FROM named UNION ALL SELECT * FROM missing
