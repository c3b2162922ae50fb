SELECT delivery_id, line_no,
       CASE WHEN field IS NULL THEN 'malformed'
            WHEN list_has_any(unreadable, [
                'fiscal_year', 'revenue', 'ebitda', 'ebit', 'net_income', 'total_assets', 'total_equity',
                'total_debt', 'cash_and_equiv', 'current_assets', 'current_liabilities', 'capex',
                'operating_cash_flow', 'shares_outstanding'
            ]) THEN 'bad_value' ELSE 'ok' END AS status,
       nullif(field['ticker'], '') AS ticker, number['fiscal_year']::INT AS fiscal_year,
       number['revenue'] AS revenue, number['ebitda'] AS ebitda, number['ebit'] AS ebit,
       number['net_income'] AS net_income, number['total_assets'] AS total_assets,
       number['total_equity'] AS total_equity, number['total_debt'] AS total_debt,
       number['cash_and_equiv'] AS cash_and_equiv, number['current_assets'] AS current_assets,
       number['current_liabilities'] AS current_liabilities, number['capex'] AS capex,
       number['operating_cash_flow'] AS operating_cash_flow, number['shares_outstanding'] AS shares_outstanding
FROM ${csv_numbers}
WHERE dataset = 'financials'
