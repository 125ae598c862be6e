WITH input_pages AS {{pdf_parse_pages}}
FROM {{page_chunks}}
