"""Incremental jobs that process each new file once and resume from checkpoints."""
