SELECT bas_dd, record ->> 'ISU_CD' AS isu_cd, record ->> 'ISU_NM' AS isu_nm,
    record ->> 'TDD_CLSPRC' AS tdd_clsprc, record ->> 'CMPPREVDD_PRC' AS cmpprevdd_prc,
    record ->> 'FLUC_RT' AS fluc_rt, record ->> 'NAV' AS nav, record ->> 'TDD_OPNPRC' AS tdd_opnprc,
    record ->> 'TDD_HGPRC' AS tdd_hgprc, record ->> 'TDD_LWPRC' AS tdd_lwprc,
    record ->> 'ACC_TRDVOL' AS acc_trdvol, record ->> 'ACC_TRDVAL' AS acc_trdval, record ->> 'MKTCAP' AS mktcap,
    record ->> 'INVSTASST_NETASST_TOTAMT' AS invstasst_netasst_totamt, record ->> 'LIST_SHRS' AS list_shrs,
    record ->> 'IDX_IND_NM' AS idx_ind_nm, record ->> 'OBJ_STKPRC_IDX' AS obj_stkprc_idx,
    record ->> 'CMPPREVDD_IDX' AS cmpprevdd_idx, record ->> 'FLUC_RT_IDX' AS fluc_rt_idx,
    replace(bas_dd, '-', '') AS bas_dd_api, source_sys
FROM {{feed_records}}
