-- The chunks of input_pages(source_file, source_path, page_num, text), which the including statement defines.
WITH RECURSIVE raw_texts AS (SELECT struct_pack(source_file, source_path, page_num) AS page, text FROM input_pages),
paragraphs AS {{text_paragraphs}},
packing(page, para_seq, opened_at, packed) AS (
    SELECT page, para_seq, para_seq, paragraph FROM paragraphs WHERE para_seq = 1
    UNION ALL
    SELECT p.page, p.para_seq,
        if(length(packed) + 2 + length(paragraph) <= 800, opened_at, p.para_seq),
        if(length(packed) + 2 + length(paragraph) <= 800, packed || chr(10) || chr(10) || paragraph, paragraph)
    FROM packing
    JOIN paragraphs p ON p.page = packing.page AND p.para_seq = packing.para_seq + 1
), whole_texts AS (
    SELECT struct_pack(page, opened_at) AS id, arg_max(packed, para_seq) AS whole FROM packing GROUP BY ALL
), numbered AS (
    SELECT id.page AS page, id.opened_at AS opened_at, piece_seq, piece,
        count(*) FILTER (length(piece) >= 120 OR id.opened_at = 1 AND piece_seq = 1)
            OVER (PARTITION BY id.page ORDER BY id.opened_at, piece_seq) AS chunk_seq
    FROM {{text_pieces}}
), merged AS (
    SELECT page.source_file, page.source_path, page.page_num, chunk_seq,
        string_agg(piece, chr(10) || chr(10) ORDER BY opened_at, piece_seq) AS chunk_text
    FROM numbered
    GROUP BY ALL
)
SELECT md5(concat_ws('||', source_path, page_num, chunk_seq, chunk_text)) AS chunk_id, *,
    length(chunk_text) AS chunk_char_len
FROM merged
