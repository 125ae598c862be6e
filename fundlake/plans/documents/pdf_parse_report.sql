SELECT source_path, source_file, if(reason IS NULL, 'OK', 'FAIL') AS status, reason, len(page_texts) AS page_cnt
FROM {{decoded_files}}
