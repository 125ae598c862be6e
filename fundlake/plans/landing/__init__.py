"""Jobs that load and maintain the landing zone."""
