SELECT delivery_id, line_no, CASE WHEN field IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       nullif(field['ticker'], '') AS ticker, nullif(field['name'], '') AS name,
       nullif(field['sector'], '') AS sector, nullif(field['industry'], '') AS industry,
       nullif(field['country'], '') AS country,
       CASE WHEN field IS NOT NULL THEN nullif(coalesce(field['currency'], 'INR'), '') END AS currency
FROM ${csv_records}
WHERE dataset = 'companies'
