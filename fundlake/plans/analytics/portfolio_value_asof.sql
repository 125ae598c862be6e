WITH prices AS (
    SELECT isu_cd AS etf_code, bas_dd, tdd_clsprc FROM {{silver_etf_trades}} WHERE tdd_clsprc IS NOT NULL
), invested AS (
    SELECT bas_dd, customer_id, sum(qty * tdd_clsprc) AS worth, count(*) - count(tdd_clsprc) AS unpriced
    FROM {{silver_etf_portfolio}}
    ASOF LEFT JOIN prices USING (etf_code, bas_dd)
    GROUP BY ALL
), amounts AS (
    SELECT bas_dd, customer_id, ifnull(cash_amt, 0) AS cash_amt, ifnull(worth, 0) AS etf_eval_amt,
        ifnull(unpriced, 0) AS unpriced_cnt
    FROM invested
    FULL JOIN {{silver_cash_portfolio}} USING (bas_dd, customer_id)
)
SELECT bas_dd, customer_id, customer_grade, cash_amt, etf_eval_amt, cash_amt + etf_eval_amt AS total_asset,
    unpriced_cnt
FROM amounts
ASOF LEFT JOIN {{current_customers}} USING (customer_id, bas_dd)
