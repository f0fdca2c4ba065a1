"""Utilities for starting, checkpointing and monitoring streaming queries and managing their state."""
