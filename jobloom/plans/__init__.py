"""Batch jobs. Each takes ``(spark, data_dir, store_dir=None)`` and returns a DataFrame.

``data_dir`` is read-only and contains the input feeds, lookup lists and initial tables.
``store_dir`` is where tables persist between jobs. If it is omitted, the job uses a new store
in the shared scratch directory, so it returns its result without modifying existing data.
"""

from datetime import datetime

# Default timestamp written by jobs. A fixed value makes reruns comparable; the
# CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2025, 2, 1)
