"""Spark jobs for user similarity search and recommendations on rating data."""

__version__ = "0.1.0"
