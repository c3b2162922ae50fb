SELECT (SELECT count(*) FROM companies) AS company_count,
       count(*) AS statement_count,
       (SELECT count(*) FROM market_data) AS quote_count,
       (SELECT count(DISTINCT sector) FROM companies) AS sector_count,
       count(DISTINCT ticker) AS reporting_tickers,
       count(DISTINCT fiscal_year) AS year_count,
       min(fiscal_year) AS first_year,
       max(fiscal_year) AS latest_year,
       (SELECT max(as_of_date) FROM market_data) AS as_of_date,
       (SELECT min(ticker) FROM companies) AS default_ticker
FROM financials
