WITH books AS (SELECT * FROM ${finite_statements}), agreeing AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::INT AS agreeing_years
    FROM books a JOIN books b USING (fiscal_year, revenue, net_income, total_assets)
    WHERE a.ticker < b.ticker AND revenue <> 0 AND net_income <> 0 AND total_assets <> 0
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT ticker_a, ticker_b, agreeing_years, count(*)::INT AS shared_years
FROM agreeing
JOIN financials a ON a.ticker = ticker_a
JOIN financials b ON b.ticker = ticker_b AND b.fiscal_year = a.fiscal_year
GROUP BY ALL
