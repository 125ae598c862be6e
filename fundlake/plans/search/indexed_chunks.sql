WITH to_embed AS {{pdf_chunk_table}}
SELECT chunk_id, source_path, page_num, chunk_seq, embedding FROM {{hashed_vectors}}
