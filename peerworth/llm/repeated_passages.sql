-- Bytes are handled as pairs of hexadecimal digits.
WITH encoded AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, length(digits) // 2 AS n_bytes FROM documents
), suffixes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, substring(digits, 2 * place + 1, 100) AS opening FROM encoded
), marked AS (
    SELECT *, length(opening) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY opening) AS repeats FROM suffixes
), covered AS (
    SELECT doc_id, place, opening[:2] AS byte,
           bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous_removed
    FROM marked WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND previous_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM encoded LEFT JOIN covered USING (doc_id) GROUP BY doc_id, n_bytes
