-- uses: document_words
-- The words of each document that quote the benchmark exactly, and the items that they quote.
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS terms, least(len(terms), 10) AS size
    FROM benchmark
), phrases AS (
    SELECT item_id, size, array_to_string(terms[place:place + size - 1], ' ') AS phrase
    FROM items, generate_series(1, len(terms) - size + 1) AS places(place) WHERE size > 0
), texts AS (
    SELECT doc_id, regexp_extract_all(folded_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms FROM document_words
), runs AS (
    SELECT doc_id, place, list(term) OVER (in_order ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, array_to_string(run[1:size], ' ') AS phrase FROM runs, (SELECT DISTINCT size FROM phrases))
    JOIN phrases USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(terms) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
