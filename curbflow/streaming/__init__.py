"""Structured Streaming jobs that run indefinitely or process the available data and stop."""
