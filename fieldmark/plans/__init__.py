"""Predefined jobs. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Jobs that write data also accept an ``output`` path. If it is omitted, they write to a new folder
under ``spark.checkpoint.dir`` and log its path.

Each ``x_sql`` module contains the DuckDB reference queries for the jobs in module ``x``. The tests
compare job results against these queries.
"""
