SELECT *
FROM (
    SELECT isu_cd, bas_dd, load_ts,
        try_cast(regexp_extract(tdd_clsprc, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS tdd_clsprc
    FROM etf_trades
)
WHERE isu_cd IS NOT NULL AND bas_dd IS NOT NULL AND isfinite(tdd_clsprc)
QUALIFY row_number() OVER (PARTITION BY isu_cd ORDER BY bas_dd DESC, load_ts DESC, tdd_clsprc DESC) = 1
