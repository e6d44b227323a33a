"""Readers and writers: input tables, message topics, metric folders and versioned tables."""
