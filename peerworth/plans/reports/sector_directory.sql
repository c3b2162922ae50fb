SELECT sector, count(*) AS company_count, count(fiscal_year) AS peer_count,
       count(DISTINCT industry) AS industry_count, min(ticker) AS first_ticker
FROM companies LEFT JOIN ${latest_statements} USING (ticker)
GROUP BY sector
