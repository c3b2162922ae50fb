SELECT ticker, name, m.* EXCLUDE (ticker)
FROM companies JOIN ${compute_metrics} m USING (ticker)
ORDER BY ticker, fiscal_year
