WITH held AS (SELECT DISTINCT customer_id, etf_code FROM {{current_holdings}} WHERE qty > 0),
pairs AS (
    SELECT a.etf_code, b.etf_code AS neighbor_code, count(*) AS shared_cnt
    FROM held a
    JOIN held b ON a.customer_id = b.customer_id AND a.etf_code != b.etf_code
    GROUP BY ALL
)
SELECT etf_code,
    row_number() OVER (PARTITION BY etf_code ORDER BY shared_cnt DESC, neighbor_code)::INTEGER AS neighbor_rank,
    neighbor_code, shared_cnt, shared_cnt / holders AS shared_share
FROM pairs
JOIN (SELECT etf_code, count(*) AS holders FROM held GROUP BY etf_code) USING (etf_code)
QUALIFY neighbor_rank <= 5
