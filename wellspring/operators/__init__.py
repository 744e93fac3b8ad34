"""Reusable DataFrame operators; they take column names and know nothing about water."""
