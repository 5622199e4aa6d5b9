"""Trend analytics for prediction markets on Apache Spark."""

__version__ = "0.2.0"
