SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id)::INTEGER AS hit_rank,
    chunk_id, source_file, page_num, score
FROM {{question_chunk_scores}}
QUALIFY hit_rank <= 5
