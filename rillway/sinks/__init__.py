"""Sinks for the console, plain files, and tables that commit one batch at a time."""
