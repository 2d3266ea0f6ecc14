"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators take and return DataFrames, and
expect ``doc_id`` and ``text`` columns unless documented otherwise.
"""
