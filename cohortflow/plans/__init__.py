"""Runnable queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``sql`` directory contains the equivalent DuckDB queries.
"""
