"""Data sources and sinks: the log, document store, lake, catalog and stored tables."""
