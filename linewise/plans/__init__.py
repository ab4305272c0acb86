"""Prebuilt jobs that run on a directory of tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data
also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
Each module has a companion ``<module>_sql`` with DuckDB reference queries for the tests.
"""
