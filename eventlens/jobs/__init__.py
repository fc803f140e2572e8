"""Runnable jobs that connect sources, operators and sinks. The entry point is ``python -m eventlens``."""
