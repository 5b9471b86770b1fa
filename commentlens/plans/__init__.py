"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new scratch directory.
Each ``NAME_sql`` module holds the DuckDB reference queries used to test module ``NAME``.
"""
