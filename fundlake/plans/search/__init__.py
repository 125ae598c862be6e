"""Vector indexing and retrieval for document chunks."""
