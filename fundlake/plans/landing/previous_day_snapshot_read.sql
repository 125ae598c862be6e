SELECT customer_id, bas_dd, load_ts, etf_code, qty FROM customer_etf_portfolio WHERE bas_dd = '2026-03-01'
