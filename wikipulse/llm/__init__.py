"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and its defaults; ``jobs`` applies them to
the stored tables ``documents``, ``benchmark`` and ``pages``.
"""
