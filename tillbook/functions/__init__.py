"""Column expressions that use only Spark's built-in functions.

Helpers that are applied to many columns take a column name or SQL expression string. This needs one
JVM call instead of hundreds, whose overhead would exceed the runtime of a small job.
"""
