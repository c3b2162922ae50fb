SELECT delivery_id, dataset, ticker, fiscal_year, count(*) AS row_count, min(line_no) AS first_line,
       count(DISTINCT row_values) > 1 AS conflicting
FROM ${scanned_lines}
WHERE ticker IS NOT NULL AND (dataset <> 'financials' OR fiscal_year IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
