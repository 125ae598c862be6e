WITH newest AS (
    SELECT *
    FROM etf_trades
    WHERE isu_cd IS NOT NULL AND bas_dd IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY isu_cd, bas_dd
        ORDER BY load_ts DESC, isu_nm DESC, tdd_clsprc DESC, cmpprevdd_prc DESC, fluc_rt DESC, nav DESC,
            tdd_opnprc DESC, tdd_hgprc DESC, tdd_lwprc DESC, acc_trdvol DESC, acc_trdval DESC, mktcap DESC,
            invstasst_netasst_totamt DESC, list_shrs DESC, idx_ind_nm DESC, obj_stkprc_idx DESC,
            cmpprevdd_idx DESC, fluc_rt_idx DESC, bas_dd_api DESC, source_sys DESC
    ) = 1
), parsed AS (
    SELECT bas_dd, isu_cd, isu_nm, idx_ind_nm, bas_dd_api,
        list_transform(
            [tdd_clsprc, cmpprevdd_prc, fluc_rt, nav, tdd_opnprc, tdd_hgprc, tdd_lwprc, acc_trdvol, acc_trdval,
                mktcap, invstasst_netasst_totamt, list_shrs, obj_stkprc_idx, cmpprevdd_idx, fluc_rt_idx],
            lambda raw: CASE
                WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(raw AS DOUBLE))
                THEN try_cast(raw AS DOUBLE)
            END
        ) AS m
    FROM newest
)
SELECT bas_dd, isu_cd, isu_nm, m[1] AS tdd_clsprc, m[2] AS cmpprevdd_prc, m[3] AS fluc_rt, m[4] AS nav,
    m[5] AS tdd_opnprc, m[6] AS tdd_hgprc, m[7] AS tdd_lwprc, m[8] AS acc_trdvol, m[9] AS acc_trdval,
    m[10] AS mktcap, m[11] AS invstast_netast_totamt, m[12] AS list_shrs, idx_ind_nm,
    m[13] AS obj_stkprc_idx, m[14] AS cmpprevdd_idx, m[15] AS fluc_rt_idx, bas_dd_api
FROM parsed
