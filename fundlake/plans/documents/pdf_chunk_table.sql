WITH input_pages AS {{newest_pages}}
FROM {{page_chunks}}
