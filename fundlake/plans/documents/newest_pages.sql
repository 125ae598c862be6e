SELECT DISTINCT * FROM pdf_pages QUALIFY parsed_at = max(parsed_at) OVER (PARTITION BY source_path)
