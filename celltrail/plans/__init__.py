"""Lazy DataFrame plans for cell detection and related reports on call legs and bearer events.

Each module defines DataFrame transformations, followed by named reports that take
`(spark, inputs)`. The corresponding `_sql` module has equivalent DuckDB SQL queries.
"""
