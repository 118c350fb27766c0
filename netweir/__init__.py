"""Streaming ingestion, table maintenance and analysis of network-flow records on Spark."""

__version__ = "0.1.0"
