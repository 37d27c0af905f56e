"""Warehouse reports and jobs.

Each is a function that takes `(spark, source, ...)` and returns a DataFrame. `source` is an export
directory, a table store root or a `Warehouse`. Jobs that write also take a `target`; if it is
omitted, they do a trial run in a new directory under `spark.checkpoint.dir`.
"""
