"""Streaming jobs. Each takes ``(spark, data_dir, store_dir=None)``, like the batch jobs.

A job processes all available files and returns its result; the next call with the same
``store_dir`` processes only new files. A ``Pace`` with an interval keeps it running.

Feeds contain duplicates and rows that arrive days late, and every row must be counted exactly
once. The jobs therefore use no watermarks and keep deduplication state in RocksDB or in the
store's tables.
"""
