"""Portfolio and market reports for dashboards and assistants."""
