-- Each document's words as they are, and with A to Z lowered.
SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_text,
       regexp_extract_all(folded_text, '[^\x20\x09-\x0D]+') AS folded
FROM documents
