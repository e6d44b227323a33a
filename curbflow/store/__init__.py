"""Compact the metric folders as they grow, and read them without scanning every file."""
