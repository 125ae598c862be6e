WITH profiles AS (FROM {{current_customers}} QUALIFY bas_dd = max(bas_dd) OVER (PARTITION BY customer_id)),
balances AS (FROM {{silver_cash_portfolio}} QUALIFY bas_dd = max(bas_dd) OVER (PARTITION BY customer_id)),
held AS (FROM {{silver_etf_portfolio}} QUALIFY bas_dd = max(bas_dd) OVER (PARTITION BY customer_id)),
fund_names AS (
    SELECT isu_cd AS etf_code, last(isu_nm ORDER BY bas_dd) AS etf_name FROM {{silver_etf_master}} GROUP BY ALL
), prices AS (
    SELECT isu_cd AS etf_code, last(tdd_clsprc ORDER BY bas_dd) AS price
    FROM {{silver_etf_trades}}
    WHERE tdd_clsprc IS NOT NULL
    GROUP BY ALL
), portfolios AS (
    SELECT customer_id, bas_dd AS holdings_dd,
        list(struct_pack(etf_code, etf_name, qty, price) ORDER BY etf_code) FILTER (qty > 0) AS entries,
        sum(qty * price) FILTER (qty > 0) AS worth
    FROM held
    LEFT JOIN fund_names USING (etf_code)
    LEFT JOIN prices USING (etf_code)
    GROUP BY ALL
)
SELECT customer_id, customer_grade, risk_profile_name, ifnull(balances.cash_amt, 0) AS cash_amt, holdings_dd,
    ifnull(entries, []) AS holdings, ifnull(worth, 0) AS etf_eval_amt,
    ifnull(balances.cash_amt, 0) + ifnull(worth, 0) AS total_asset
FROM profiles
LEFT JOIN balances USING (customer_id)
LEFT JOIN portfolios USING (customer_id)
