"""Streaming jobs that incrementally update tables as new fact files arrive in the warehouse.

Facts can arrive weeks late and must never be dropped, so no job sets a watermark. State that is no
larger than the result is kept in Spark's state store. State that grows with the facts is kept in
Parquet tables, from which each micro-batch reads only the affected partitions.

Each job processes the available data and returns its table. Rerunning with the same ``output``
resumes where it stopped, with exactly-once semantics. Dimensions are read at the start of a run,
so restart a long-running job to pick up new operators or routes.
"""
