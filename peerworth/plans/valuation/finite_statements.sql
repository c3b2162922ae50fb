-- The statements, with NaN and infinite amounts as null.
SELECT ticker, fiscal_year,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (ticker, fiscal_year)))
            THEN COLUMNS(* EXCLUDE (ticker, fiscal_year)) END
FROM financials
