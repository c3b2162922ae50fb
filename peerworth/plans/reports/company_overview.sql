SELECT ticker, name, sector, country, fiscal_year, revenue_growth, ebitda_margin, net_margin, roe, roa,
       debt_to_equity, current_ratio, fcf_yield, pe_ratio, ev_ebitda, pb_ratio, composite_score,
       nullif(net_income, 0) * nullif(pe_ratio, 0) AS implied_market_cap
FROM companies
LEFT JOIN ${newest_metrics} USING (ticker)
LEFT JOIN (SELECT ticker, composite_score FROM ${comparative_valuation}) USING (ticker)
