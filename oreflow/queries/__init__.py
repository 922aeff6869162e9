"""Predefined queries over a directory of retail tables, each stored as ``<table>.parquet``.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a job create a new
lake in the cluster's shared directory. Where a result can be expressed in plain SQL, the equivalent DuckDB statement
is defined as a constant next to the query, and the tests compare the two results.
"""
