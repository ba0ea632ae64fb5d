"""Job definitions. Each job takes a Spark session and a data directory and returns a DataFrame.

Jobs that write data take ``output``, a directory that can be reused across runs. By default they
write to a new directory under ``spark.checkpoint.dir``. Each module's ``_sql`` counterpart holds
reference SQL for its exact jobs, which the tests use to verify their results.
"""
