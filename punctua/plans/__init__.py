"""Batch jobs.

Each job takes a Spark session and a source and returns a DataFrame. The source is a directory of
Parquet tables, ``catalog:<database>`` or a ``Warehouse``. Jobs that write take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
