"""Batch queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that also write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Unless documented otherwise, messages are not deduplicated, language codes are compared
verbatim, and null is treated as a separate language.
"""
