SELECT bas_dd, risk_profile_name, count(*) AS customer_cnt, count(*) FILTER (holding_cnt > 0) AS investor_cnt,
    sum(a.cash_amt) AS cash_amt, sum(a.etf_eval_amt) AS etf_eval_amt, sum(a.total_asset) AS total_asset,
    sum(a.etf_eval_amt) / nullif(sum(a.total_asset), 0) AS etf_share
FROM {{customer_assets}} a
GROUP BY bas_dd, risk_profile_name
