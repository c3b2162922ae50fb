-- Every data line with a map from header name to field text, which is null if the line is malformed.
WITH split AS (
    SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(content, '^\x{FEFF}', '') ELSE content END || ',' AS line,
           CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)+') THEN list_transform(
               regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
               lambda field: CASE WHEN starts_with(field, '"')
                                  THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END
           ) END AS fields
    FROM csv_lines
)
SELECT l.delivery_id, l.dataset, l.line_no, l.content,
       CASE WHEN len(l.fields) = len(h.fields) THEN map_from_entries(list_transform(
           list_distinct(h.fields), lambda name: {'k': name, 'v': l.fields[list_position(h.fields, name)]}
       )) END AS field
FROM split l
LEFT JOIN split h ON h.delivery_id = l.delivery_id AND h.dataset = l.dataset AND h.line_no = 1
WHERE l.line_no <> 1 AND l.content <> ''
