-- uses: numbered_words
-- The measures behind the base quality rules.
WITH runs AS (
    SELECT *, string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM numbered_words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), starts AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, run) > 1 AS repeats FROM runs
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeated FROM starts
), counted AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
), lined AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
)
SELECT * EXCLUDE (lines), len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM counted JOIN lined USING (doc_id)
