-- The parsed lines of all three datasets, with their values as text and their missing required columns.
SELECT delivery_id, 'companies' AS dataset, line_no, status, ticker, NULL::INT AS fiscal_year,
       to_json([name, sector, industry, country, currency])::VARCHAR AS row_values,
       [CASE WHEN ticker IS NULL THEN 'ticker' END, CASE WHEN name IS NULL THEN 'name' END,
        CASE WHEN sector IS NULL THEN 'sector' END] AS missing
FROM ${csv_scan_companies}
UNION ALL
SELECT delivery_id, 'financials', line_no, status, ticker, fiscal_year,
       [amount + 0 FOR amount IN [
           revenue, ebitda, ebit, net_income, total_assets, total_equity, total_debt, cash_and_equiv,
           current_assets, current_liabilities, capex, operating_cash_flow, shares_outstanding
       ]]::VARCHAR,
       [CASE WHEN ticker IS NULL THEN 'ticker' END, CASE WHEN fiscal_year IS NULL THEN 'fiscal_year' END]
FROM ${csv_scan_financials}
UNION ALL
SELECT delivery_id, 'market_data', line_no, status, ticker, NULL,
       (price + 0, market_cap + 0, as_of_date)::VARCHAR, [CASE WHEN ticker IS NULL THEN 'ticker' END]
FROM ${csv_scan_market_data}
