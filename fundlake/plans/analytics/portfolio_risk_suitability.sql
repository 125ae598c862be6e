WITH levels AS (
    SELECT isu_cd AS etf_code,
        (row_number() OVER (ORDER BY round(volatility, 6) DESC, isu_cd) - 1) * 5 // count(*) OVER () + 1 AS fund_level
    FROM {{etf_stability_metrics}}
    WHERE volatility IS NOT NULL
), prices AS (
    SELECT isu_cd AS etf_code, arg_max(tdd_clsprc, bas_dd) AS price
    FROM {{silver_etf_trades}}
    WHERE tdd_clsprc IS NOT NULL
    GROUP BY ALL
), customers AS (FROM {{customer_segments}} QUALIFY bas_dd = max(bas_dd) OVER ())
SELECT customer_id, risk_profile_level, count(*) AS holding_cnt, count(*) - count(fund_level) AS unrated_cnt,
    count(*) FILTER (fund_level < risk_profile_level) AS bolder_cnt, ifnull(sum(qty * price), 0) AS etf_eval_amt,
    ifnull(sum(qty * price) FILTER (fund_level < risk_profile_level), 0) / nullif(etf_eval_amt, 0) AS bolder_share
FROM customers
JOIN {{current_holdings}} USING (bas_dd, customer_id)
LEFT JOIN prices USING (etf_code)
LEFT JOIN levels USING (etf_code)
WHERE qty > 0
GROUP BY customer_id, risk_profile_level
