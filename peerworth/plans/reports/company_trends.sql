SELECT ticker, fiscal_year, 'FY' || fiscal_year AS year_label, metric, value
FROM ${compute_metrics}
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    revenue, ebitda, net_income, ebitda_margin, net_margin, roe, roa, debt_to_equity, current_ratio
))
WHERE ticker IN (SELECT ticker FROM companies)
