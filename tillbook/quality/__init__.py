"""Data quality checks and profiling for typed order lines."""
