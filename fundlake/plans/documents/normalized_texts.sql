-- The rows of raw_texts, which the including statement defines, with their text normalised as clean_text.
SELECT * EXCLUDE (text),
    (ifnull(text, ''))
        .replace(chr(160), ' ')
        .replace(chr(13) || chr(10), chr(10))
        .replace(chr(13), chr(10))
        .regexp_replace('[ \t]+', ' ', 'g')
        .regexp_replace('\n\n+', chr(10) || chr(10), 'g')
        .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS clean_text
FROM raw_texts
