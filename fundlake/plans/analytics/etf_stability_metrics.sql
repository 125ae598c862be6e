WITH series AS (
    SELECT isu_cd, bas_dd, tdd_clsprc AS price, lag(tdd_clsprc) OVER so_far AS previous,
        max(tdd_clsprc) OVER so_far AS peak
    FROM {{silver_etf_trades}}
    WHERE tdd_clsprc > 0
    WINDOW so_far AS (PARTITION BY isu_cd ORDER BY bas_dd)
)
SELECT isu_cd, count(*) AS price_days,
    last(price ORDER BY bas_dd) / first(price ORDER BY bas_dd) - 1 AS total_return,
    stddev_samp(price / previous - 1) AS volatility, max(1 - price / peak) AS max_drawdown
FROM series
GROUP BY isu_cd
