SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(list_shrs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(list_shrs AS DOUBLE))
        THEN try_cast(list_shrs AS DOUBLE)
    END AS list_shrs
)
FROM (
    SELECT *
    FROM etf_master
    WHERE isu_cd IS NOT NULL AND bas_dd IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY isu_cd, bas_dd
        ORDER BY load_ts DESC, isu_nm DESC, idx_ind_nm DESC, list_shrs DESC, source_sys DESC
    ) = 1
)
