"""Batch jobs. Each takes a session and an input location and returns a DataFrame."""
