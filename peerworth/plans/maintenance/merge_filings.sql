SELECT * EXCLUDE (kind, filed_at)
FROM ${statement_versions}
QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1
    AND kind = 'report'
