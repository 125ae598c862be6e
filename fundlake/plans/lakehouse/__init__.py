"""The bronze, silver and gold layers, and the data quality checks between them."""
