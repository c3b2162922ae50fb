SELECT 'financials' AS dataset, ticker, fiscal_year FROM financials ANTI JOIN companies USING (ticker)
UNION ALL
SELECT 'market_data', ticker, NULL FROM market_data ANTI JOIN companies USING (ticker)
