"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns its
result. Jobs that write tables also take ``output_dir``, which defaults to a new directory under
the cluster's shared directory. Each ``NAME_sql`` module implements the jobs of ``NAME`` in plain
DuckDB SQL, which the tests use as a reference.
"""
