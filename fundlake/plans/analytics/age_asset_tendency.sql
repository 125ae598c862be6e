SELECT bas_dd, (floor((year(try_cast(bas_dd AS DATE)) - birth_year) / 10) * 10)::INTEGER AS age_band, asset_band,
    count(*) AS customer_cnt, sum(holding_cnt) / count(*) AS avg_holding_cnt,
    sum(etf_eval_amt) / nullif(sum(total_asset), 0) AS etf_share,
    avg(risk_profile_level) FILTER (risk_profile_level BETWEEN 1 AND 5) AS avg_risk_level
FROM {{customer_assets}}
GROUP BY ALL
