WITH joined AS (
    SELECT row_number() OVER (ORDER BY ticker, fiscal_year) AS id, *
    FROM companies FULL JOIN financials USING (ticker) FULL JOIN market_data USING (ticker)
), numbers AS (
    SELECT if(isnan(COLUMNS(* EXCLUDE (id))), NULL, COLUMNS(* EXCLUDE (id))), id
    FROM (SELECT * EXCLUDE (ticker, name, sector, industry, country, currency, fiscal_year, as_of_date) FROM joined)
)
SELECT nullif(COLUMNS(['ticker', 'name', 'sector', 'industry', 'country', 'currency']), ''),
       fiscal_year, numbers.* EXCLUDE (id), as_of_date
FROM joined JOIN numbers USING (id)
