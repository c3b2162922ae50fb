-- The stored metrics table.
SELECT ticker, fiscal_year, revenue_growth, ebitda_margin, net_margin, roe, roa, debt_to_equity,
       current_ratio, fcf, fcf_yield, pe_ratio, ev_ebitda, pb_ratio
FROM ${compute_metrics}
