"""Spark analytics for database fleet telemetry."""

__version__ = "0.3.0"
