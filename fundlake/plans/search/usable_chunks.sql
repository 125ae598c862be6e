SELECT * REPLACE (embedding::DOUBLE[] AS embedding), split_part(source_file, '_', 1) AS etf_code
FROM {{newest_chunks}}
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND list_filter(embedding, lambda x: x != 0) != []
