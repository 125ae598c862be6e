SELECT bas_dd, isu_cd, column_name, raw_value, count(*) AS row_cnt
FROM (
    UNPIVOT (SELECT * EXCLUDE (isu_nm, idx_ind_nm, bas_dd_api, load_ts, source_sys) FROM etf_trades)
    ON COLUMNS(* EXCLUDE (bas_dd, isu_cd)) INTO NAME column_name VALUE raw_value
)
WHERE trim(raw_value, ' ') != ''
    AND (
        regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(raw_value AS DOUBLE))
    ) IS NOT TRUE
GROUP BY ALL
