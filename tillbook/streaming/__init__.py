"""Structured Streaming jobs that read Parquet files as they arrive in an inbox folder.

No job uses a watermark, because duplicates and corrections can arrive arbitrarily late. Results
are therefore independent of arrival order, batch size and restarts.
"""
