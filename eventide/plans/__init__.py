"""Batch jobs: each is a function of ``(spark, data_dir)`` that reads the stored tables under
``data_dir`` and returns its result DataFrame."""
