WITH to_embed AS (SELECT * EXCLUDE (embedding) FROM {{newest_chunks}})
SELECT chunk_id, source_file, page_num, chunk_seq, embedding FROM {{hashed_vectors}}
