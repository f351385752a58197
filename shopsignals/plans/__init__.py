"""Batch jobs. Each is a function of ``(spark, data_dir)`` that returns its result."""
