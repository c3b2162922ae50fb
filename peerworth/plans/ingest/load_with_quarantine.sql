SELECT delivery_id, dataset, line_no, ticker, fiscal_year,
       coalesce(fault, CASE row_number() OVER (PARTITION BY dataset, ticker, fiscal_year, fault
                                               ORDER BY delivery_id DESC, line_no DESC)
                       WHEN 1 THEN 'loaded' ELSE 'superseded' END) AS outcome
FROM (
    SELECT *, CASE WHEN status <> 'ok' THEN status
                   WHEN list_count(missing) > 0 THEN 'missing_required' END AS fault
    FROM ${scanned_lines}
)
