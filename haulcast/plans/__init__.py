"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame.
Jobs that also write files accept an ``output_dir`` and publish a new versioned release there, defaulting to
a new directory under ``spark.checkpoint.dir``. With ``strict``, a job fails on invalid rows instead of
quarantining them.
"""
