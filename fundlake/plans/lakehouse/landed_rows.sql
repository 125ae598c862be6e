-- Every raw row of the five tables, with the rest of its key and its values other than load_ts as lists.
SELECT 'customer_master' AS table_name, bas_dd, load_ts, [customer_id] AS entity,
    [birth_year::VARCHAR, risk_profile_level::VARCHAR, risk_profile_name, join_date::VARCHAR, customer_grade,
        source_sys] AS content
FROM customer_master
UNION ALL
SELECT 'customer_cash_portfolio', bas_dd, load_ts, [customer_id], [source_sys, cash_amt::VARCHAR]
FROM customer_cash_portfolio
UNION ALL
SELECT 'customer_etf_portfolio', bas_dd, load_ts, [customer_id, etf_code], [source_sys, qty::VARCHAR]
FROM customer_etf_portfolio
UNION ALL
SELECT 'etf_master', bas_dd, load_ts, [isu_cd], [isu_nm, idx_ind_nm, list_shrs, source_sys]
FROM etf_master
UNION ALL
SELECT 'etf_trades', bas_dd, load_ts, [isu_cd], list_value(*COLUMNS(* EXCLUDE (load_ts)))
FROM etf_trades
