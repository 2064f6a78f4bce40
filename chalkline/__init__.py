"""Audited ingestion and analytics of American-football data on Apache Spark."""

__version__ = "0.1.0"
