-- For files that hold a text layer; SQL cannot open PDF syntax.
SELECT source_path, source_file, page_num, text, 'OK' AS status, NULL AS reason FROM {{pdf_parse_pages}}
UNION ALL
SELECT source_path, source_file, NULL, NULL, 'FAIL', reason FROM {{decoded_files}} WHERE reason IS NOT NULL
