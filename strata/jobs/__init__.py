"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw extracts as ``<table>.parquet``.  Jobs that
store tables write under the shared folder named by the session's
``spark.checkpoint.dir`` (see :mod:`strata.sources.storage`).
"""
