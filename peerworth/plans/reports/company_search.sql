SELECT ticker, name, sector, fiscal_year, revenue_growth,
       CASE WHEN revenue_growth >= 0 THEN 'up' WHEN revenue_growth < 0 THEN 'down' END AS direction,
       abs(revenue_growth) AS magnitude
FROM companies LEFT JOIN ${newest_metrics} USING (ticker)
