"""Whole jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet file
per table (``ticks.parquet``, ``tick_log.parquet``, ``pairs.parquet``, ...).
"""
