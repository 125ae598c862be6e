-- The allocation over the rows that silver can keep: for each key, those of the first run that saw it.
WITH cutoff AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00'),
kept_customers AS (
    FROM customer_master
    QUALIFY rank() OVER (PARTITION BY bas_dd, customer_id ORDER BY (load_ts >= (FROM cutoff)) IS TRUE) = 1
), kept_cash AS (
    FROM customer_cash_portfolio
    QUALIFY rank() OVER (PARTITION BY bas_dd, customer_id ORDER BY (load_ts >= (FROM cutoff)) IS TRUE) = 1
), kept_holdings AS (
    FROM customer_etf_portfolio
    QUALIFY rank() OVER (
        PARTITION BY bas_dd, customer_id, etf_code ORDER BY (load_ts >= (FROM cutoff)) IS TRUE
    ) = 1
), kept_trades AS (
    FROM etf_trades
    QUALIFY rank() OVER (PARTITION BY bas_dd, isu_cd ORDER BY (load_ts >= (FROM cutoff)) IS TRUE) = 1
)
FROM (
    WITH customer_master AS (FROM kept_customers),
        customer_cash_portfolio AS (FROM kept_cash),
        customer_etf_portfolio AS (FROM kept_holdings),
        etf_trades AS (FROM kept_trades)
    FROM {{gold_asset_allocation_daily}}
)
