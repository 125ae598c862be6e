WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS hit_rank,
        '[' || source_file || ' p.' || page_num || '] ' || chunk_text AS block
    FROM {{question_chunk_scores}}
    WHERE chunk_text != ''
    QUALIFY hit_rank <= 5
)
SELECT question_id, question, ifnull(list(chunk_id ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS chunk_ids,
    count(DISTINCT source_path) AS source_cnt,
    ifnull(string_agg(block, chr(10) || chr(10) ORDER BY hit_rank), '') AS context
FROM search_questions
LEFT JOIN hits USING (question_id)
GROUP BY question_id, question
