-- The latest-year metrics of listed companies, with their sector.
SELECT m.*, c.sector
FROM ${compute_metrics} m JOIN companies c USING (ticker)
WHERE m.fiscal_year = (SELECT max(fiscal_year) FROM financials)
