"""Predefined queries that run each job on a directory of ``<table>.parquet`` inputs.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new workspace in the
session's shared directory; call ``tillcast.plans`` or ``tillcast.streaming`` to configure paths and options.
"""
