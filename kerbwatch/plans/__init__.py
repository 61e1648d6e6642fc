"""Batch jobs and reports: functions that read a directory of tables and return a DataFrame.

Each takes a Spark session and a ``source`` directory. Jobs that write also take an ``output``
directory and return the written data. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``, which is useful for trial runs. The ``sql`` directory holds independent
SQL implementations of the same results.
"""
