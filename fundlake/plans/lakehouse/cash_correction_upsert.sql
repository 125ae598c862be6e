WITH winners AS (
    SELECT *, if(load_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00', 2, 1) AS batch
    FROM customer_cash_portfolio
    WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, bas_dd, batch ORDER BY load_ts DESC, source_sys DESC, cash_amt DESC
    ) = 1
)
SELECT customer_id, bas_dd, load_ts, cash_amt::DOUBLE AS cash_amt,
    (lag(cash_amt) OVER batches)::DOUBLE AS previous_cash_amt,
    CASE WHEN batch = 1 THEN 'kept' WHEN lag(batch) OVER batches = 1 THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM winners
WINDOW batches AS (PARTITION BY customer_id, bas_dd ORDER BY batch)
QUALIFY lead(batch) OVER batches IS NULL
