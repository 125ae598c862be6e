SELECT bas_dd, record ->> 'ISU_CD' AS isu_cd, record ->> 'ISU_NM' AS isu_nm,
    record ->> 'IDX_IND_NM' AS idx_ind_nm, record ->> 'LIST_SHRS' AS list_shrs, source_sys
FROM {{feed_records}}
WHERE bas_dd LIKE '%-01'
QUALIFY row_number() OVER (PARTITION BY bas_dd, isu_cd ORDER BY page_no, record_no) = 1
