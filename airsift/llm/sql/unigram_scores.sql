-- uses: document_words
-- The add-one unigram model's scores. The empty token is the end, and the loop is CRC-32, a bit at a time.
WITH tokens AS (
    SELECT doc_id, unnest(folded || ['']) AS token, xor(4294967295, list_reduce(
        [4294967295] || flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)
    )) % 7 = 2 AS held_out
    FROM document_words
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
     (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
GROUP BY ALL
