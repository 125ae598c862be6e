SELECT question_id, customer_id, chunks.* EXCLUDE (embedding),
    round(list_cosine_similarity(asked.embedding::DOUBLE[], chunks.embedding), 6) AS score
FROM (
    FROM search_questions
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND list_filter(embedding, lambda x: x != 0) != []
) asked, {{usable_chunks}} chunks
