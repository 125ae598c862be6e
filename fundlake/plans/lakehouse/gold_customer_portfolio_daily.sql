SELECT *, qty * tdd_clsprc AS etf_eval_amt, ifnull(cash_amt, 0) + ifnull(etf_eval_amt, 0) AS est_total_asset
FROM (
    SELECT bas_dd, customer_id, customer_grade, risk_profile_level, risk_profile_name, cash_amt,
        etf_code, etf_name, idx_ind_nm, qty, tdd_clsprc
    FROM {{current_customers}}
    LEFT JOIN {{silver_cash_portfolio}} USING (bas_dd, customer_id)
    LEFT JOIN {{silver_etf_portfolio}} USING (bas_dd, customer_id)
    LEFT JOIN (SELECT bas_dd, isu_cd AS etf_code, isu_nm AS etf_name, idx_ind_nm FROM {{silver_etf_master}})
        USING (bas_dd, etf_code)
    LEFT JOIN (SELECT bas_dd, isu_cd AS etf_code, tdd_clsprc FROM {{silver_etf_trades}})
        USING (bas_dd, etf_code)
)
