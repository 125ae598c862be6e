"""Operational reports on lakehouse loads."""
