"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write output also take ``output_dir``. Where a job can be expressed in plain SQL,
``sql/<job>.sql`` contains a DuckDB reference query that the tests compare the job against.
"""
