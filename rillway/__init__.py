"""Restartable PySpark jobs that maintain up-to-date tables from message topics and Parquet folders."""

__version__ = "0.1.0"
