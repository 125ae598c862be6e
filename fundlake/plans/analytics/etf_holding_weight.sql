SELECT *, etf_eval_amt / nullif(sum(etf_eval_amt) OVER (PARTITION BY bas_dd), 0) AS weight
FROM (
    SELECT bas_dd, etf_code, etf_name, count(*) AS holder_cnt, sum(qty) AS total_qty,
        ifnull(sum(etf_eval_amt), 0) AS etf_eval_amt
    FROM {{gold_customer_portfolio_daily}}
    WHERE qty > 0
    GROUP BY ALL
)
