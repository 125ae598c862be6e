SELECT chunk_id, change_type, source_path, page_num, chunk_seq, chunk_text
FROM (
    SELECT *, 'insert' AS change_type FROM {{pdf_chunk_table}}
    UNION ALL
    SELECT *, 'delete' FROM {{chunks_before_cutoff}}
)
QUALIFY count(*) OVER (PARTITION BY chunk_id) = 1
