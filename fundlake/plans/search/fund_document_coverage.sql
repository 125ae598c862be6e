WITH held AS (FROM {{current_holdings}} QUALIFY bas_dd = max(bas_dd) OVER () AND qty > 0),
holders AS (SELECT etf_code, count(*) AS holder_cnt FROM held GROUP BY ALL)
SELECT etf_code, holder_cnt, count(DISTINCT source_path) AS document_cnt, count(chunk_id) AS chunk_cnt,
    count(*) FILTER (chunk_id IN (SELECT chunk_id FROM {{usable_chunks}})) AS searchable_cnt
FROM holders
LEFT JOIN {{newest_chunks}} ON etf_code = split_part(source_file, '_', 1)
GROUP BY etf_code, holder_cnt
