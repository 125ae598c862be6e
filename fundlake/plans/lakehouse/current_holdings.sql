SELECT *
FROM customer_etf_portfolio
WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL AND etf_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, bas_dd, etf_code ORDER BY load_ts DESC, source_sys DESC, qty DESC
) = 1
