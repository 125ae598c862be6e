WITH owned AS (
    SELECT bas_dd, customer_id, count(*) FILTER (qty > 0) AS holding_cnt,
        ifnull(max(cash_amt), 0) AS cash_amt, ifnull(sum(etf_eval_amt), 0) AS etf_eval_amt
    FROM {{gold_customer_portfolio_daily}}
    GROUP BY ALL
)
SELECT *, cash_amt + etf_eval_amt AS total_asset,
    CASE
        WHEN total_asset < 10e6 THEN 'under_10m' WHEN total_asset < 50e6 THEN 'under_50m'
        WHEN total_asset < 100e6 THEN 'under_100m' WHEN total_asset < 500e6 THEN 'under_500m' ELSE 'from_500m'
    END AS asset_band
FROM owned
JOIN {{current_customers}} USING (bas_dd, customer_id)
