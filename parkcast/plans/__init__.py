"""Batch jobs: each reads a data directory, applies operators and returns a DataFrame.

Every job is a function of `(spark, data_dir)`. Jobs that write output also take `out_dir`, write
eagerly when called and return the rows as stored.
"""
