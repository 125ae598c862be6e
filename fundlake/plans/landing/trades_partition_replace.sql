SELECT bas_dd, isu_cd, tdd_clsprc, load_ts, source_sys
FROM etf_trades
WHERE bas_dd != ''
QUALIFY rank() OVER (PARTITION BY bas_dd ORDER BY load_ts DESC) = 1
