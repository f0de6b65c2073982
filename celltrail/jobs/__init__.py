"""Batch jobs that write tables.

A job takes `(spark, settings)` and returns the table it wrote. Each module ends with trial runs
that take `(spark, inputs)`, run a job against a fresh warehouse and return its output.
"""
