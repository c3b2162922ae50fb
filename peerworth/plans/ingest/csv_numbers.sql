-- Every data line with a map of its fields that are numbers, and the names of those that hold other text.
WITH trimmed AS (
    SELECT *, list_filter(
        list_transform(map_entries(field), lambda entry: {'name': entry.key, 'text': trim(entry.value, ' ')}),
        lambda entry: entry.text NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
    ) AS filled
    FROM ${csv_records}
), parsed AS (
    SELECT *, list_transform(filled, lambda entry: {'name': entry.name, 'value': CASE
        WHEN regexp_full_match(entry.text, CASE entry.name WHEN 'fiscal_year' THEN '[0-9]{1,9}'
                               ELSE '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' END)
         AND isfinite(try_cast(entry.text AS DOUBLE)) THEN try_cast(entry.text AS DOUBLE) END}) AS entries
    FROM trimmed
)
SELECT delivery_id, dataset, line_no, field, map_from_entries(entries) AS number,
       [entry.name FOR entry IN entries IF entry.value IS NULL] AS unreadable
FROM parsed
