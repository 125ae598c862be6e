WITH trades AS {{silver_etf_trades}},
last_quotes AS (
    SELECT isu_cd, isu_nm, bas_dd AS last_bas_dd, tdd_clsprc AS last_close, nav AS last_nav
    FROM trades
    WHERE tdd_clsprc IS NOT NULL
    QUALIFY bas_dd = max(bas_dd) OVER (PARTITION BY isu_cd)
)
SELECT isu_cd, last_quotes.isu_nm, last_bas_dd, last_close, last_nav, count(tdd_clsprc) AS priced_days,
    avg(tdd_clsprc) AS avg_close, min(tdd_clsprc) AS min_close, max(tdd_clsprc) AS max_close,
    sum(ifnull(acc_trdvol, 0)) AS total_volume, sum(ifnull(acc_trdval, 0)) AS total_value
FROM trades
LEFT JOIN last_quotes USING (isu_cd)
GROUP BY ALL
