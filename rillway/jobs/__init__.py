"""Deployable jobs. Each takes its input as a DataFrame and its outputs as paths."""
