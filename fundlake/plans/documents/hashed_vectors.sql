-- The rows of to_embed, which the including statement defines, with the stand-in model's vector for chunk_text.
SELECT * EXCLUDE (slots, counts, norm), list_transform(counts, lambda n: n / greatest(norm, 1)) AS embedding
FROM (
    SELECT *, sqrt(list_dot_product(counts, counts)) AS norm
    FROM (
        SELECT *, list_transform(range(64), lambda slot: len(list_filter(slots, lambda s: s = slot))::DOUBLE) AS counts
        FROM (
            SELECT *,
                translate(chunk_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                    .regexp_extract_all('[^ \t\r\n]+')
                    .list_transform(lambda word: ('0x' || left(md5(word), 2))::INTEGER % 64) AS slots
            FROM to_embed
            WHERE chunk_text != ''
        )
    )
)
