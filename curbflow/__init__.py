"""Metrics, lookups and analytics for ride-hailing trips on Apache Spark."""

__version__ = "0.1.0"
