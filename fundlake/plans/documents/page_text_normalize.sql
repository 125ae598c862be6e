WITH raw_texts AS (SELECT DISTINCT source_path, parsed_at, page_num, text FROM pdf_pages)
SELECT *, length(clean_text) AS char_len FROM {{normalized_texts}}
