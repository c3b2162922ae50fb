-- The part of the licence scan that rests on the three base phrases.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ${document_words}
), places AS (
    SELECT doc_id, place, concat(word, ' ', lead(word) OVER in_order, ' ', lead(word, 2) OVER in_order, ' ') AS ahead
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place, label FROM places
    JOIN (VALUES ('mit license ', 'mit'), ('apache license ', 'apache'), ('general public license ', 'gpl'))
        phrases(phrase, label) ON starts_with(ahead, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY ALL
