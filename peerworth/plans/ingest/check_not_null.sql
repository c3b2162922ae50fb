SELECT delivery_id, dataset, line_no, column_name, content
FROM (SELECT *, unnest(missing) AS column_name FROM ${scanned_lines} WHERE status <> 'malformed')
JOIN csv_lines USING (delivery_id, dataset, line_no)
WHERE column_name IS NOT NULL
