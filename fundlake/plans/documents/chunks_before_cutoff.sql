WITH input_pages AS (
    SELECT DISTINCT *
    FROM pdf_pages
    WHERE parsed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
    QUALIFY parsed_at = max(parsed_at) OVER (PARTITION BY source_path)
)
FROM {{page_chunks}}
