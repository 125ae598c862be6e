WITH calendar AS (
    SELECT (DATE '2025-12-31' + n::INTEGER)::VARCHAR AS bas_dd, n::INTEGER AS day_counter FROM range(1, 67) t(n)
)
SELECT bas_dd,
    CASE WHEN bas_dd <= '2026-01-20' THEN 1 WHEN bas_dd <= '2026-02-28' THEN 2 ELSE 3 END AS run_no,
    day_counter,
    ifnull(trades, 20) AS trade_rows,
    CASE WHEN bas_dd LIKE '%-01' THEN ifnull(funds, 20) END AS master_rows
FROM calendar
LEFT JOIN (SELECT bas_dd, count(*) AS trades FROM {{land_etf_trades}} GROUP BY bas_dd) USING (bas_dd)
LEFT JOIN (SELECT bas_dd, count(*) AS funds FROM {{land_etf_master}} GROUP BY bas_dd) USING (bas_dd)
