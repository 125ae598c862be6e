FROM pdf_embedded QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY chunked_at DESC) = 1
