"""End-to-end jobs. Most take a SparkSession and the directory of a study's tables, and return a DataFrame.

Each ``NAME_sql`` module holds the DuckDB reference queries for the jobs in module ``NAME``.
"""
