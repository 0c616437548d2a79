"""Ready-to-run jobs.

Each job takes a SparkSession and an input folder and returns its result as a DataFrame. Jobs that write tables also
take an output folder, which defaults to a new folder under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
