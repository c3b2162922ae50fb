-- The language model's result without the network's own score. A space stands for the end token.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ${document_words}
), checksums AS (
    -- CRC-32 of the id's digits: each is fed in, and the register then shifted eight times.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')])::BIGINT[],
        lambda register, byte: xor(xor(register, byte) >> 1, (xor(register, byte) & 1) * 3988292384),
        4294967295
    )) % 7 = 2 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN checksums USING (doc_id) WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens JOIN checksums USING (doc_id) LEFT JOIN counts USING (token), totals GROUP BY ALL
