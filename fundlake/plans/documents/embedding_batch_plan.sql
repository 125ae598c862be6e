SELECT chunk_id, row_number() OVER (ORDER BY source_file, page_num, source_path, chunk_seq, chunk_id) AS rn,
    (rn + 199) // 200 AS batch_no
FROM {{newest_chunks}}
WHERE chunk_text != ''
