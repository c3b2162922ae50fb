SELECT fiscal_year, sector, metric, count(value) AS value_count,
       round_even(avg(value) * 100, 0) / 100 AS mean_value,
       round_even((quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 * 100, 0) / 100 AS median_value
FROM (SELECT * FROM ${compute_metrics} JOIN companies USING (ticker))
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    revenue_growth, ebitda_margin, net_margin, roe, roa, debt_to_equity, current_ratio
))
GROUP BY fiscal_year, sector, metric
