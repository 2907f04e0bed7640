"""Whole jobs over a folder of raw tables.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
store tables or run streams write below ``spark.checkpoint.dir``.
"""
