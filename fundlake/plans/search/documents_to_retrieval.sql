WITH passages AS (WITH to_embed AS {{file_chunks}} FROM {{hashed_vectors}}),
asked AS (
    WITH to_embed AS (SELECT question_id, question AS chunk_text FROM search_questions)
    FROM {{hashed_vectors}}
    WHERE list_max(embedding) > 0
), scored AS (
    SELECT question_id, passages.* EXCLUDE (embedding),
        round(list_cosine_similarity(asked.embedding, passages.embedding), 6) AS score
    FROM asked, passages
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id)::INTEGER AS hit_rank,
    chunk_id, source_file, page_num, chunk_text, score
FROM scored
QUALIFY hit_rank <= 5
