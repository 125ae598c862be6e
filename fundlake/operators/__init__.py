"""Domain-agnostic DataFrame operators."""
