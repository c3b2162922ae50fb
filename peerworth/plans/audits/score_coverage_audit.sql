WITH years AS (
    SELECT ticker, count(*)::INT AS years, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
    FROM financials GROUP BY ticker
)
SELECT ticker,
       CASE WHEN years IS NULL THEN 'no_statements'
            WHEN last_year < (SELECT max(fiscal_year) FROM financials) THEN 'lagging'
            WHEN m.ticker IS NULL THEN 'no_quote'
            WHEN composite_score IS NULL THEN 'incomplete' ELSE 'scored' END AS status,
       coalesce(years, 0) AS year_count, first_year, last_year,
       last_year - first_year + 1 - years AS missing_years,
       ((SELECT max(as_of_date) FROM market_data) - as_of_date)::INT AS quote_age_days
FROM companies
LEFT JOIN years USING (ticker)
LEFT JOIN market_data m USING (ticker)
LEFT JOIN ${comparative_valuation} USING (ticker)
