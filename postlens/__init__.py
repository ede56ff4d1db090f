"""Trend, sentiment and network analytics for streams and archives of short social posts."""

__version__ = "0.1.0"
