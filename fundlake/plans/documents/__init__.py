"""Jobs that turn fund documents into pages, chunks and embeddings."""
