"""Queries over the raw and published tables.

Each public function of the form ``name(spark, data_dir, ...)`` reads the
tables stored as ``<data_dir>/<table>.parquet`` and returns a DataFrame; the
``*_frames`` helpers take DataFrames and do the actual work, so jobs can feed
them from any source.
"""
