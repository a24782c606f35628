"""Spark jobs that turn quarterly deliveries of company filings into industry fundamentals."""

__version__ = "0.1.0"
