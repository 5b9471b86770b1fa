"""Structured Streaming jobs.

Each job processes all available input, stops, and returns the contents of its output table. When rerun
with the same ``output_dir`` it resumes from its checkpoint; with ``continuous=True`` it keeps
running instead of stopping. Each ``NAME_sql`` module defines the expected results of ``NAME`` in DuckDB SQL.
"""
