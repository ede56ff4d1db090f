"""Skew-tolerant joins, rankings, windows and graph algorithms."""
