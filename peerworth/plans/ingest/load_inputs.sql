WITH scanned AS (
    SELECT *, dataset <> 'companies'
               AND NOT bool_or(dataset = 'companies') OVER (PARTITION BY delivery_id, ticker) AS orphan
    FROM ${scanned_lines}
), files AS (
    SELECT delivery_id, (3 - count(*) FILTER (
               line_no = 1 AND dataset IN ('companies', 'financials', 'market_data')))::INT AS missing_files
    FROM csv_lines GROUP BY delivery_id
), repeats AS (
    SELECT delivery_id, count(*) AS repeated FROM ${check_primary_key} GROUP BY delivery_id
), faults AS (
    SELECT delivery_id, missing_files, count(*) FILTER (status <> 'ok') AS bad_lines,
           coalesce(sum(list_count(missing)) FILTER (status <> 'malformed'), 0)::BIGINT AS null_violations,
           coalesce(repeated, 0) AS duplicate_keys
    FROM files LEFT JOIN scanned USING (delivery_id) LEFT JOIN repeats USING (delivery_id)
    GROUP BY ALL
), verdicts AS (
    SELECT *, missing_files + bad_lines + null_violations + duplicate_keys = 0 AS loaded FROM faults
)
SELECT delivery_id, CASE WHEN loaded THEN 'loaded' ELSE 'rejected' END AS status,
       missing_files, bad_lines, null_violations, duplicate_keys,
       count(*) FILTER (loaded AND dataset = 'companies') AS company_rows,
       count(*) FILTER (loaded AND dataset = 'financials') AS statement_rows,
       count(*) FILTER (loaded AND dataset = 'market_data') AS quote_rows,
       count(*) FILTER (loaded AND orphan) AS orphan_rows
FROM verdicts LEFT JOIN scanned USING (delivery_id)
GROUP BY delivery_id, loaded, missing_files, bad_lines, null_violations, duplicate_keys
