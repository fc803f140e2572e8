"""Restartable Structured Streaming queries. Each takes streaming DataFrames, an output and a ``Runner``."""
