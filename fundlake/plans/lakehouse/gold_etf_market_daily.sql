SELECT bas_dd, isu_cd, isu_nm, idx_ind_nm, tdd_clsprc, nav, fluc_rt, acc_trdvol, acc_trdval, mktcap
FROM {{silver_etf_trades}}
