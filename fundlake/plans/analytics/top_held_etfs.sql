SELECT bas_dd, etf_code, min(etf_name) AS etf_name, min(idx_ind_nm) AS idx_ind_nm,
    count(DISTINCT customer_id) AS holder_cnt
FROM {{gold_customer_portfolio_daily}} portfolio
WHERE qty > 0 AND portfolio.etf_name IS NOT NULL
GROUP BY bas_dd, etf_code
ORDER BY holder_cnt DESC, bas_dd, etf_code
LIMIT 10
