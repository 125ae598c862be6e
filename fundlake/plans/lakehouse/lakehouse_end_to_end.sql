WITH account AS {{landing_quality_report}}
SELECT 'bronze' AS layer, table_name, 2 * sum(row_cnt)::BIGINT AS row_cnt FROM account GROUP BY table_name
UNION ALL
SELECT 'silver', table_name, sum(key_cnt)::BIGINT FROM account GROUP BY table_name
UNION ALL
SELECT 'gold', 'vw_customer_portfolio_daily', count(*) FROM {{gold_customer_portfolio_daily}}
UNION ALL
SELECT 'gold', 'vw_customer_asset_allocation_daily', count(*) FROM {{current_customers}}
UNION ALL
SELECT 'gold', 'vw_etf_market_daily', count(*) FROM {{silver_etf_trades}}
