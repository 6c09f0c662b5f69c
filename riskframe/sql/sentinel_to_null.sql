SELECT SK_ID_PREV,
       nullif(CASE WHEN isnan(DAYS_FIRST_DRAWING) THEN NULL ELSE DAYS_FIRST_DRAWING END, 365243) AS DAYS_FIRST_DRAWING,
       nullif(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END, 365243) AS DAYS_FIRST_DUE,
       nullif(CASE WHEN isnan(DAYS_LAST_DUE_1ST_VERSION) THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END, 365243) AS DAYS_LAST_DUE_1ST_VERSION,
       nullif(CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END, 365243) AS DAYS_LAST_DUE,
       nullif(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END, 365243) AS DAYS_TERMINATION
FROM previous_application
