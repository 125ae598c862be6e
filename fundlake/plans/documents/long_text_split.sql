WITH raw_texts AS (SELECT doc_id, text FROM documents),
whole_texts AS (SELECT doc_id AS id, clean_text AS whole FROM {{normalized_texts}})
SELECT id AS doc_id, piece_seq, piece AS piece_text, length(piece) AS piece_len FROM {{text_pieces}}
