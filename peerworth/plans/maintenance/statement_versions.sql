-- The stored statements and the usable filings together, with non-finite amounts as null.
SELECT ticker, fiscal_year,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (ticker, fiscal_year, filing_id, kind, filed_at)))
            THEN COLUMNS(* EXCLUDE (ticker, fiscal_year, filing_id, kind, filed_at)) END,
       filing_id, kind, filed_at
FROM (
    SELECT *, 'report' AS kind FROM financials
    UNION ALL BY NAME SELECT * EXCLUDE (remark, received_at) FROM ${usable_filings}
)
