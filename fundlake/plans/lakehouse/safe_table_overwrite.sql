WITH old_pages AS (
    SELECT DISTINCT * FROM pdf_pages WHERE parsed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
    QUALIFY parsed_at = max(parsed_at) OVER (PARTITION BY source_path)
), old_master AS (
    FROM {{current_customers}} WHERE bas_dd < '2026-03-01' QUALIFY bas_dd = max(bas_dd) OVER ()
), versions AS (
    SELECT 'customer_master' AS table_name, false AS is_new, risk_profile_level AS value FROM old_master
    UNION ALL SELECT 'customer_master', true, risk_profile_level FROM {{customer_master_refresh}}
    UNION ALL SELECT 'pdf_text', false, length(text) FROM old_pages
    UNION ALL SELECT 'pdf_text', true, length(text) FROM {{newest_pages}}
    UNION ALL SELECT 'pdf_chunks', false, chunk_char_len FROM {{chunks_before_cutoff}}
    UNION ALL SELECT 'pdf_chunks', true, chunk_char_len FROM {{pdf_chunk_table}}
), attempts AS (
    SELECT table_name, attempt, attempt = 3 AS is_new
    FROM unnest(['customer_master', 'pdf_text', 'pdf_chunks']) AS tables(table_name), unnest([1, 2, 3]) AS tries(attempt)
)
SELECT table_name, attempt, if(attempt = 2, 'FAILED', 'SUCCEEDED') AS status, count(versions.is_new) AS row_cnt,
    ifnull(sum(value), 0)::BIGINT AS value_sum
FROM attempts LEFT JOIN versions USING (table_name, is_new)
GROUP BY ALL
