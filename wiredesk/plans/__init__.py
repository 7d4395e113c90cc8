"""Predefined pipelines that run the jobs and operators on a directory of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
tables use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql``
module with equivalent DuckDB queries, which the tests use as a reference.
"""
