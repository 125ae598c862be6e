SELECT *, cash_amt + etf_eval_amt AS total_asset
FROM (
    SELECT bas_dd, customer_id, customer_grade, risk_profile_name,
        ifnull(max(cash_amt), 0) * count(*) AS cash_amt, ifnull(sum(etf_eval_amt), 0) AS etf_eval_amt
    FROM {{gold_customer_portfolio_daily}}
    GROUP BY ALL
)
