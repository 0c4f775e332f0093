"""Batch jobs.

Each job takes a SparkSession and the raw table directory, and returns its result as a DataFrame. If ``output_dir``
is set, the job writes its tables there, overwriting earlier output, and reuses any tables written there by upstream
jobs. Otherwise, it uses a new directory under ``spark.checkpoint.dir``.
"""
