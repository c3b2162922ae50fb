SELECT ticker, quote_id, quoted_at, price,
       price / nullif(net_income / nullif(shares_outstanding, 0), 0) AS pe_ratio,
       (market_cap + total_debt - cash_and_equiv) / nullif(ebitda, 0) AS ev_ebitda,
       market_cap / nullif(total_equity, 0) AS pb_ratio,
       (operating_cash_flow - capex) / nullif(market_cap, 0) * 100 AS fcf_yield
FROM ${newest_quotes} LEFT JOIN ${latest_statements} USING (ticker)
