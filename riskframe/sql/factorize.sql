WITH apps AS (
  SELECT SK_ID_CURR, FLAG_OWN_CAR, FLAG_OWN_REALTY, 0 AS t FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, FLAG_OWN_CAR, FLAG_OWN_REALTY, 1 AS t FROM application_test),
car AS (
  SELECT FLAG_OWN_CAR AS v, CAST(row_number() OVER (ORDER BY min([t, SK_ID_CURR])) - 1 AS INTEGER) AS code
  FROM apps WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR),
realty AS (
  SELECT FLAG_OWN_REALTY AS v, CAST(row_number() OVER (ORDER BY min([t, SK_ID_CURR])) - 1 AS INTEGER) AS code
  FROM apps WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY)
SELECT a.SK_ID_CURR,
       CAST(coalesce(c.code, -1) AS INTEGER) AS FLAG_OWN_CAR,
       CAST(coalesce(r.code, -1) AS INTEGER) AS FLAG_OWN_REALTY
FROM apps a
LEFT JOIN car c ON a.FLAG_OWN_CAR = c.v
LEFT JOIN realty r ON a.FLAG_OWN_REALTY = r.v
