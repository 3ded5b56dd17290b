"""Spark analytics for incident records: events with a timestamp, a location and a category."""

__version__ = "0.3.0"
