"""Structured Streaming jobs that incrementally update tables and query results."""
