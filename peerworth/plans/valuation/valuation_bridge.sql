SELECT ticker, fiscal_year, price, net_income / nullif(shares_outstanding, 0) AS eps, market_cap,
       market_cap + total_debt - cash_and_equiv AS enterprise_value,
       fcf, pe_ratio, ev_ebitda, pb_ratio, fcf_yield
FROM ${current_peers} LEFT JOIN ${finite_quotes} USING (ticker)
