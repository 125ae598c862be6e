SELECT customer_id, bas_dd, etf_code, load_ts, qty::DOUBLE AS qty,
    if(load_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00', 2, 1) AS run_no
FROM customer_etf_portfolio
WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL AND etf_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, bas_dd, etf_code ORDER BY run_no, load_ts DESC, source_sys DESC, qty DESC
) = 1
