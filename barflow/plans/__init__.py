"""End-to-end jobs, each a function of ``(spark, data_dir)`` that returns its main result.

``data_dir`` contains the tables listed in :mod:`barflow.sources.tables`. Jobs that write tables
also take ``output``, the directory of a :class:`barflow.sources.store.Store`, which defaults to a
new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB reference queries for testing the corresponding job module.
"""
