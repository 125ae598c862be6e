SELECT source_path, regexp_extract(source_path, '[^/]*$') AS source_file,
    CASE
        WHEN content IS NULL THEN 'missing' WHEN octet_length(content) = 0 THEN 'empty'
        WHEN try(decode(content)) IS NULL THEN 'undecodable'
    END AS reason,
    if(reason IS NULL, string_split(try(decode(content)), chr(12)), []) AS page_texts
FROM pdf_files
WHERE ends_with(source_path, '.pdf')
