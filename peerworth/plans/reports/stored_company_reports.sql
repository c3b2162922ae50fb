SELECT ticker, labels.title, sheet.fiscal_year,
       CASE WHEN sheet.pe_ratio <> 0 THEN 'P/E ' || labels.pe_ratio ELSE '—' END AS pe_label,
       CASE WHEN sheet.revenue_growth >= 0 THEN 'up' WHEN sheet.revenue_growth < 0 THEN 'down' END AS growth_direction,
       sheet.composite_score, position, bubble_size, roe_sector_mean, coalesce(points, 0) AS trend_points
FROM ${company_overview} sheet
JOIN ${kpi_sheet_labels} labels USING (ticker)
LEFT JOIN ${valuation_ledger} ledger USING (ticker)
LEFT JOIN ${valuation_map} bubbles USING (ticker)
LEFT JOIN (SELECT ticker, sector_mean AS roe_sector_mean FROM ${company_vs_sector} WHERE metric = 'roe') USING (ticker)
LEFT JOIN (SELECT ticker, count(value) AS points FROM ${company_trends} GROUP BY ticker) USING (ticker)
