SELECT * EXCLUDE (delivery_id, line_no, status), delivery_id, line_no
FROM ${csv_scan_financials}
WHERE status = 'ok' AND ticker IS NOT NULL AND fiscal_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY delivery_id DESC, line_no DESC) = 1
