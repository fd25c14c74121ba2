"""Insurance batch jobs.

Each job takes a SparkSession and the directory of raw extracts and returns a DataFrame. Jobs that write data
also accept an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
