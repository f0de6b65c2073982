"""Structured Streaming jobs that keep tables up to date as files arrive.

Rows can arrive hours or days late and must not be dropped, so no job uses a watermark. State
bounded by the result size is kept in Spark's state store. State that grows with the input is kept
in partitioned tables, and each micro-batch reads only the affected partitions. Every write uses a
commit ID derived from its micro-batch, so replaying a batch after a restart is idempotent.

Each job takes `(spark, settings)` and returns its result table when the stream stops. Each module
ends with trial-run entry points that take `(spark, inputs)`.
"""
