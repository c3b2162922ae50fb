-- Each ticker's own newest statement with its metrics.
SELECT * FROM ${compute_metrics} QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker)
