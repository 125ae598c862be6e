-- The records of each day's final pages as JSON, or fallback records for a requested day without any.
WITH calls AS {{checked_responses}},
final_pages AS (
    SELECT bas_dd, page_no, json_extract(try_cast(body AS JSON), '$.OutBlock_1[*]') AS records
    FROM calls
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY bas_dd, page_no ORDER BY fetched_ts DESC, response_id DESC) = 1
), received AS (
    SELECT bas_dd, page_no, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM final_pages
)
SELECT *, 'krx_api' AS source_sys FROM received
UNION ALL
SELECT bas_dd, 0, 0, json_object('ISU_CD', printf('ETF%04d', unnest(range(1, 21)))), 'local_fallback'
FROM (SELECT bas_dd FROM calls WHERE bas_dd IS NOT NULL EXCEPT SELECT bas_dd FROM received)
