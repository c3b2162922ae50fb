-- The statements of the table-wide latest fiscal year.
SELECT * FROM ${finite_statements} WHERE fiscal_year = (SELECT max(fiscal_year) FROM financials)
