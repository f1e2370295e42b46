-- uses: numbered_words
WITH runs AS (
    SELECT *, md5(string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS run
    FROM numbered_words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
