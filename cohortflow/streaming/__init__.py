"""Structured Streaming jobs that update tables as files arrive in the data directory.

Events can arrive months late, so no job sets a watermark and late data is never dropped. Jobs persist
their state in tables, and resume from their checkpoint when rerun with the same ``output``. The ``sql``
directory holds DuckDB queries that define the tables these jobs converge to.
"""
