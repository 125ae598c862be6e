WITH best AS (
    FROM {{question_chunk_scores}}
    QUALIFY row_number() OVER (PARTITION BY question_id, etf_code ORDER BY score DESC, chunk_id) = 1
), fund_names AS (
    SELECT isu_cd AS etf_code, first(isu_nm ORDER BY bas_dd DESC, load_ts DESC, isu_nm DESC) AS etf_name
    FROM etf_master
    GROUP BY isu_cd
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, etf_code)::INTEGER AS fund_rank,
    etf_code, etf_name, chunk_id, score
FROM best
LEFT JOIN fund_names USING (etf_code)
QUALIFY fund_rank <= 3
