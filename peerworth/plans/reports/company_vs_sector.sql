WITH own AS (
    SELECT ticker, fiscal_year, metric, value
    FROM ${newest_metrics}
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ebitda_margin, net_margin, roe, roa, revenue_growth, fcf_yield))
)
SELECT ticker, sector, fiscal_year, metric, value, mean_value AS sector_mean
FROM own JOIN companies USING (ticker) LEFT JOIN ${rounded_sector_statistics} USING (sector, metric)
