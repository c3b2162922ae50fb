SELECT sector, (row_number() OVER (PARTITION BY sector ORDER BY composite_score DESC, ticker))::INT AS position,
       ticker, name, composite_score, pe_ratio, roe
FROM ${comparative_valuation} JOIN companies USING (ticker, sector)
WHERE composite_score IS NOT NULL AND net_income > 0 AND total_equity > 0
QUALIFY position <= 10
