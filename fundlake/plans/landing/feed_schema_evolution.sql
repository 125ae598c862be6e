WITH fields AS (
    SELECT bas_dd, page_no, record_no, record ->> 'ISU_CD' AS isu_cd, lower(field.key) AS column_name,
        field.value ->> '$' AS field_value
    FROM {{feed_records}}, json_each(record) AS field
    QUALIFY row_number() OVER (PARTITION BY bas_dd, page_no, record_no, column_name ORDER BY field.id DESC) = 1
)
SELECT bas_dd, isu_cd, column_name, field_value, count(*) AS row_cnt
FROM fields ANTI JOIN (DESCRIBE etf_trades) USING (column_name)
WHERE field_value IS NOT NULL
GROUP BY ALL
