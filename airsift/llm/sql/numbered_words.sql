-- uses: document_words
-- One row per word, with its place in the document from 1.
SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
