"""Predefined Spark jobs over the tables in a data directory.

Every job is a function ``(spark, data_dir, ...)`` that returns a DataFrame. Jobs that also write files take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where possible, an ``<area>_sql`` module provides DuckDB SQL reference implementations of the jobs in ``<area>``. These
queries serve as an executable specification, and the tests validate the jobs' output against them.
"""
