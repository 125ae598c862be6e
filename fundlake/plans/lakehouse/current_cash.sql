SELECT *
FROM customer_cash_portfolio
WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, bas_dd ORDER BY load_ts DESC, source_sys DESC, cash_amt DESC
) = 1
