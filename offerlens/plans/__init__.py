"""Spark job entry points.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that also write files
take ``out_dir`` as the next argument, defaulting to a new directory under ``spark.checkpoint.dir``. All other
settings are keyword arguments.
"""
