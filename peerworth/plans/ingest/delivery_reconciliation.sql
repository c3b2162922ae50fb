WITH delivered AS (
    WITH statements AS (SELECT * FROM ${stream_delivery_ingest}) SELECT * FROM ${amount_cells}
), stored AS (
    WITH statements AS (SELECT * FROM financials) SELECT * FROM ${amount_cells}
), compared AS (
    SELECT ticker, fiscal_year, delivery_id,
           CASE WHEN count(stored.place) > 0 THEN coalesce(
               string_agg(column_name, ',' ORDER BY delivered.place)
                   FILTER (delivered.value IS DISTINCT FROM if(isnan(stored.value), NULL, stored.value)), ''
           ) END AS changed_columns
    FROM delivered LEFT JOIN stored USING (ticker, fiscal_year, column_name)
    GROUP BY ticker, fiscal_year, delivery_id
)
SELECT ticker, fiscal_year, delivery_id,
       CASE WHEN changed_columns IS NULL THEN 'new' WHEN changed_columns = '' THEN 'same'
            ELSE 'different' END AS outcome,
       changed_columns
FROM compared
