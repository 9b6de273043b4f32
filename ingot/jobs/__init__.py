"""Prebuilt jobs for an energy utility's bronze layer.

Each job takes a SparkSession and an input table directory, and returns a DataFrame.
Jobs that write data also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The source definitions used by the jobs are in ``definitions/``.
``sql/`` contains DuckDB reference queries that the tests use to verify many of the results.
"""
