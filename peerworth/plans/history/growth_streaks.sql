WITH books AS (SELECT * FROM ${finite_statements}), rising AS (
    SELECT b.ticker, b.fiscal_year,
           b.fiscal_year - row_number() OVER (PARTITION BY b.ticker ORDER BY b.fiscal_year) AS run
    FROM books a JOIN books b ON a.ticker = b.ticker AND a.fiscal_year + 1 = b.fiscal_year
    WHERE b.revenue > a.revenue
), runs AS (
    SELECT ticker, count(*)::INT AS length, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
    FROM rising GROUP BY ticker, run
)
SELECT ticker, coalesce(sum(length), 0)::INT AS growth_years, coalesce(max(length), 0) AS longest_run,
       first(first_year ORDER BY length DESC, last_year DESC) AS run_start,
       first(last_year ORDER BY length DESC, last_year DESC) AS run_end,
       coalesce(max(length) FILTER (last_year = (SELECT max(fiscal_year) FROM financials)), 0) AS current_run
FROM (SELECT DISTINCT ticker FROM financials) LEFT JOIN runs USING (ticker)
GROUP BY ticker
