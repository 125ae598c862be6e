WITH raw_texts AS (SELECT DISTINCT source_path, parsed_at, page_num, text FROM pdf_pages)
FROM {{text_paragraphs}}
