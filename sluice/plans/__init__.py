"""Batch jobs. A job takes ``(spark, data_dir)``, reads the input tables and returns a DataFrame.

Jobs that write output also take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
