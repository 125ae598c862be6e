-- The overlapping pieces of whole_texts(id, whole), which the including statement defines.
WITH RECURSIVE walk(id, whole, step, piece, next_start) AS (
    SELECT id, whole, 0, NULL::VARCHAR, 0::BIGINT FROM whole_texts
    UNION ALL
    SELECT id, whole, step + 1, if(is_cut, shortened, stripped),
        CASE WHEN NOT is_last THEN next_start + greatest(if(is_cut, length(shortened), 1000) - 150, 1) END
    FROM (
        SELECT *, next_start + 1000 >= length(whole) AS is_last,
            regexp_extract(stripped, '(?s)^(.*)[ \n]', 1) AS before_gap,
            NOT is_last AND length(before_gap) > 600 AS is_cut,
            regexp_replace(before_gap, '[\pZ\t-\r\x1c-\x1f\x85]+$', '') AS shortened
        FROM (
            SELECT *,
                regexp_replace(
                    substr(whole, next_start + 1, 1000),
                    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
                ) AS stripped
            FROM walk
            WHERE next_start IS NOT NULL
        )
    )
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY step) AS piece_seq, piece
FROM walk
WHERE piece != '' OR piece = whole
