"""Built-in jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads its input tables from a data directory and composes operators, sinks and streams.
Jobs that write output accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Reference SQL definitions of the results are stored alongside the jobs.
"""
