WITH merged_companies AS (SELECT * EXCLUDE (change_id) FROM ${merge_company_changes}),
     merged_statements AS (SELECT * EXCLUDE (filing_id) FROM ${merge_filings}),
     merged_quotes AS (SELECT * EXCLUDE (outcome) FROM ${merge_quotes})
SELECT ticker, fiscal_year, sector, revenue_growth, roe, pe_ratio, ev_ebitda, pb_ratio, composite_score
FROM (
    WITH companies AS (SELECT * FROM merged_companies),
         financials AS (SELECT * FROM merged_statements),
         market_data AS (SELECT * FROM merged_quotes)
    SELECT * FROM ${comparative_valuation}
)
