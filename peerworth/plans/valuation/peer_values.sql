-- One row per peer and benchmarked metric, nulls included.
SELECT ticker, sector, metric, value
FROM ${current_peers}
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    revenue_growth, ebitda_margin, net_margin, roe, roa, debt_to_equity, current_ratio,
    fcf_yield, pe_ratio, ev_ebitda, pb_ratio
))
