SELECT bas_dd, customer_id, holding_cnt, cash_amt, etf_eval_amt, total_asset,
    cash_amt / nullif(total_asset, 0) AS cash_share, etf_eval_amt / nullif(total_asset, 0) AS etf_share
FROM {{customer_assets}}
