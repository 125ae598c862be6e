WITH trades AS {{silver_etf_trades}},
gaps AS (
    SELECT isu_cd, count(gap) AS gap_days, avg(gap) AS avg_nav_gap, max(gap) AS max_nav_gap
    FROM (SELECT isu_cd, if(tdd_clsprc > 0 AND nav > 0, abs(tdd_clsprc - nav) / nav, NULL) AS gap FROM trades)
    GROUP BY isu_cd
), returns AS (
    SELECT isu_cd, nav / lag(nav) OVER series - 1 AS of_fund,
        obj_stkprc_idx / lag(obj_stkprc_idx) OVER series - 1 AS of_index
    FROM trades
    WHERE nav > 0 AND obj_stkprc_idx > 0
    WINDOW series AS (PARTITION BY isu_cd ORDER BY bas_dd)
), slopes AS (
    SELECT isu_cd, count(of_fund) AS days,
        if(days >= 3 AND var_samp(of_index) >= 1e-18, covar_samp(of_fund, of_index) / var_samp(of_index), NULL)
            AS leverage
    FROM returns
    GROUP BY isu_cd
), errors AS (
    SELECT isu_cd, stddev_samp(of_fund - leverage * of_index) AS tracking_error
    FROM returns JOIN slopes USING (isu_cd)
    GROUP BY isu_cd
)
SELECT gaps.*, ifnull(days, 0) AS return_days, leverage, tracking_error
FROM gaps LEFT JOIN slopes USING (isu_cd) LEFT JOIN errors USING (isu_cd)
