WITH filled AS (
    SELECT *, last_value(revenue IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS known
    FROM ${finite_statements}
), quotes AS (
    SELECT *, (SELECT max(fiscal_year) FROM financials) AS fiscal_year FROM ${finite_quotes}
)
SELECT filled.* EXCLUDE (known),
       (known / nullif(lag(known) OVER (PARTITION BY ticker ORDER BY fiscal_year), 0) - 1) * 100
           AS revenue_growth,
       ebitda / nullif(revenue, 0) * 100 AS ebitda_margin,
       net_income / nullif(revenue, 0) * 100 AS net_margin,
       net_income / nullif(total_equity, 0) * 100 AS roe,
       net_income / nullif(total_assets, 0) * 100 AS roa,
       total_debt / nullif(total_equity, 0) AS debt_to_equity,
       current_assets / nullif(current_liabilities, 0) AS current_ratio,
       operating_cash_flow - capex AS fcf,
       price / nullif(net_income / nullif(shares_outstanding, 0), 0) AS pe_ratio,
       (market_cap + total_debt - cash_and_equiv) / nullif(ebitda, 0) AS ev_ebitda,
       market_cap / nullif(total_equity, 0) AS pb_ratio,
       (operating_cash_flow - capex) / nullif(market_cap, 0) * 100 AS fcf_yield
FROM filled LEFT JOIN quotes USING (ticker, fiscal_year)
