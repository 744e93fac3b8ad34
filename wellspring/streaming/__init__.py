"""Structured Streaming jobs that keep survey tables and reports current as records arrive."""
