"""Runnable jobs.

Every job takes a Spark session and the directory of its input tables and returns a DataFrame. Jobs
that write tables also take ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``.
"""
