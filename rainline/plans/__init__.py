"""Whole jobs: each reads named tables (or files) and returns or writes results.

Functions that take ``(spark, tables_dir)`` read ``<tables_dir>/<name>.parquet``
tables: ``taxi_trips``, ``trip_lines``, ``weather_lines``, ``history_lines``,
``sort_records`` and ``sorted_runs``.
"""
