SELECT list_id, ticker, name IS NOT NULL AS found, name, sector, pe_ratio, roe, composite_score,
       pe_ratio_median, roe_median
FROM (SELECT DISTINCT list_id, ticker FROM peer_lists WHERE ticker IS NOT NULL)
LEFT JOIN companies USING (ticker)
LEFT JOIN ${comparative_valuation} USING (ticker, sector)
LEFT JOIN ${peer_benchmarks} USING (sector)
