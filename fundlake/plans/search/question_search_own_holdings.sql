WITH held AS (FROM {{current_holdings}} QUALIFY bas_dd = max(bas_dd) OVER () AND qty > 0)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id)::INTEGER AS hit_rank,
    chunk_id, etf_code, score
FROM {{question_chunk_scores}}
SEMI JOIN held USING (customer_id, etf_code)
QUALIFY hit_rank <= 5
