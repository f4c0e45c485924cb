"""Batch jobs.

Each job takes a Spark session and the input table directory, and returns its result as a DataFrame.
Jobs that write stages, models or reports also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
