"""Batch jobs, organized into one package per subject area.

Each package's modules take and return DataFrames or paths. Its `queries` module binds them to a
directory of stored tables, as functions of `(spark, data_dir)`.
"""
