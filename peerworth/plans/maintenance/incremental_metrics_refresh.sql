WITH merged AS (
    SELECT * EXCLUDE (filing_id) FROM ${merge_filings}
), old_rows AS (
    SELECT * FROM ${metrics_table}
), new_rows AS (
    WITH financials AS (SELECT * FROM merged) SELECT * FROM ${metrics_table}
)
SELECT ticker, fiscal_year,
       CASE WHEN o.ticker IS NULL THEN 'insert' WHEN n.ticker IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       n.* EXCLUDE (ticker, fiscal_year)
FROM old_rows o FULL JOIN new_rows n USING (ticker, fiscal_year)
WHERE o IS DISTINCT FROM n
