WITH rows_of AS (
    SELECT 'metrics' AS table_name, ticker, fiscal_year, NULL AS sector, to_json(t) AS record
    FROM ${metrics_table} t
    UNION ALL SELECT 'sector_benchmarks', NULL, NULL, sector, to_json(t) FROM ${peer_benchmarks} t
    UNION ALL SELECT 'comparative_valuation', ticker, fiscal_year, sector, to_json(t)
    FROM ${comparative_valuation} t
)
SELECT table_name,
       count(record) AS row_count,
       CASE WHEN table_name <> 'sector_benchmarks' THEN count(DISTINCT ticker) END AS tickers,
       CASE WHEN table_name <> 'sector_benchmarks' THEN count(DISTINCT fiscal_year) END AS fiscal_years,
       CASE WHEN table_name <> 'metrics' THEN count(DISTINCT sector) END AS sectors,
       coalesce(sum(len(list_filter(json_type(record, '$.*'), lambda kind: kind = 'NULL'))), 0)::BIGINT
           AS null_cells
FROM (VALUES ('metrics'), ('sector_benchmarks'), ('comparative_valuation')) names(table_name)
LEFT JOIN rows_of USING (table_name)
GROUP BY table_name
