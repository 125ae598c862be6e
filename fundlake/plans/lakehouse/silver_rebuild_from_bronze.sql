WITH silver AS (
    SELECT 'customer_master' AS table_name, bas_dd, load_ts, risk_profile_level::DOUBLE AS value
    FROM {{silver_customer_master}}
    UNION ALL SELECT 'customer_cash_portfolio', bas_dd, load_ts, cash_amt FROM {{silver_cash_portfolio}}
    UNION ALL SELECT 'customer_etf_portfolio', bas_dd, load_ts, qty FROM {{silver_etf_portfolio}}
    UNION ALL SELECT 'etf_master', bas_dd, load_ts, list_shrs FROM {{silver_etf_master}}
    UNION ALL SELECT 'etf_trades', bas_dd, NULL, tdd_clsprc FROM {{silver_etf_trades}}
), bronze AS (
    SELECT table_name, bas_dd,
        sum(if(table_name LIKE '%master' OR load_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00', 1, 2)) AS bronze_cnt
    FROM {{landed_rows}}
    WHERE list_count(entity) = len(entity)
    GROUP BY ALL
)
SELECT table_name, bas_dd, bronze_cnt::BIGINT AS bronze_cnt, count(*) AS row_cnt, max(load_ts) AS last_load_ts,
    ifnull(sum(value), 0) AS value_sum
FROM silver JOIN bronze USING (table_name, bas_dd)
GROUP BY ALL
