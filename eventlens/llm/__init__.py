"""Operators that turn web pages and raw documents into a training corpus for language models.

Unless otherwise noted, *documents* are a DataFrame with ``doc_id BIGINT`` and ``text STRING``. Null text is treated
as empty. Other columns are never read, regardless of their names, and operators that return documents pass them
through unchanged.
"""
