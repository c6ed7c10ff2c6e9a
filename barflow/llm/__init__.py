"""Operators that turn a table of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` (long) and ``text`` (string). Both are nullable, ids
need not be unique, and other columns may have any name. Output columns overwrite existing columns
of the same name. ``jobs`` applies each operator to the tables in a data directory.
"""
