WITH accepted AS (
    SELECT delivery_id FROM ${load_inputs} WHERE status = 'loaded'
), loaded_companies AS (
    SELECT * EXCLUDE (delivery_id, line_no, status) FROM ${csv_scan_companies} SEMI JOIN accepted USING (delivery_id)
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticker)
), loaded_statements AS (
    SELECT * EXCLUDE (delivery_id, line_no, status) FROM ${csv_scan_financials} SEMI JOIN accepted USING (delivery_id)
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticker, fiscal_year)
), loaded_quotes AS (
    SELECT * EXCLUDE (delivery_id, line_no, status) FROM ${csv_scan_market_data} SEMI JOIN accepted USING (delivery_id)
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticker)
)
SELECT position, ticker, name, sector, pe_ratio, ev_ebitda, roe, composite_score
FROM (
    WITH companies AS (SELECT * FROM loaded_companies),
         financials AS (SELECT * FROM loaded_statements),
         market_data AS (SELECT * FROM loaded_quotes)
    SELECT * FROM ${valuation_ledger}
)
