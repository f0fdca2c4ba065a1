"""Readers for Parquet tables, monitored directories and topics, and replays of recorded data."""
