"""Batch operations that write tables and folders without overwriting or deleting existing data."""
