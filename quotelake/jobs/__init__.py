"""Runnable jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``; jobs that store layers write them under a fresh folder in
the session's checkpoint root (``spark.checkpoint.dir``).
"""
