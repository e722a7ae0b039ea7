"""Predefined queries over a folder of billing tables.

Each query takes a Spark session and the folder, and returns a DataFrame. Queries that write statements, reports or
findings put them in a new subfolder of `spark.checkpoint.dir` and log the path. Each `<name>_sql` module is a
DuckDB SQL reference implementation of `<name>`, which the tests use to verify its results.
"""
