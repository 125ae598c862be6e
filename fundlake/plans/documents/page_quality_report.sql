SELECT source_file, count(*) AS page_cnt, count(*) FILTER (chars = 0) AS empty_page_cnt, avg(chars) AS avg_char_len
FROM (
    SELECT source_file,
        length(regexp_replace(ifnull(text, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
            AS chars
    FROM {{newest_pages}}
)
GROUP BY source_file
