"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its result.

Jobs that write output accept ``output_dir``, and jobs that maintain a persisted table accept ``state_dir``.
Both default to a new directory under ``spark.checkpoint.dir``. Jobs that accept ``landed`` can read
the publisher's raw files from that landing directory instead of their main input table.

Each module has a companion ``<module>_sql`` with DuckDB SQL reference queries for the default
parameters. The tests compare the Spark results against them.
"""
