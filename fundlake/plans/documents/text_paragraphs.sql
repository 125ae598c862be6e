-- The paragraphs of raw_texts, which the including statement defines.
SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS para_seq, unnest(parts) AS paragraph
FROM (
    SELECT * EXCLUDE (clean_text),
        regexp_split_to_array(clean_text, '\n[\pZ\t-\r\x1c-\x1f\x85]*\n')
            .list_transform(
                lambda p: regexp_replace(p, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            )
            .list_filter(lambda p: p != '') AS parts
    FROM {{normalized_texts}}
)
