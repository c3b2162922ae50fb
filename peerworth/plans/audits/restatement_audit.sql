WITH statements AS (SELECT * FROM ${statement_versions})
SELECT filing_id, column_name, ticker, fiscal_year, lag(filing_id) OVER versions AS previous_filing_id,
       lag(value) OVER versions AS old_value, value AS new_value,
       (new_value - old_value) / nullif(abs(old_value), 0) * 100 AS change_pct
FROM ${amount_cells}
WINDOW versions AS (PARTITION BY ticker, fiscal_year, column_name ORDER BY filed_at NULLS FIRST, filing_id)
QUALIFY kind = 'report' AND lag(kind) OVER versions = 'report' AND old_value IS DISTINCT FROM new_value
