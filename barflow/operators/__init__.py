"""Transformations of DataFrames and ordered series, with no table I/O."""
