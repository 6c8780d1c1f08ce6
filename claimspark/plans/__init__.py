"""Batch jobs. Each takes a SparkSession and the source data directory and returns a DataFrame.

Jobs that write results also take an ``output_dir``. Each ``*_sql`` module contains DuckDB reference
queries for the corresponding job module; the tests check that both produce the same results.
"""
