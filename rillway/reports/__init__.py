"""Batch reports on users, sales, topics and streaming progress, written as DataFrame transformations."""
