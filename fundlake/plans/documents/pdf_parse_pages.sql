SELECT source_file, source_path, generate_subscripts(page_texts, 1) AS page_num,
    regexp_replace(unnest(page_texts), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text,
    md5(source_path) AS doc_id
FROM {{decoded_files}}
