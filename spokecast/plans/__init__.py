"""Rental demand jobs and reports, composed from the operators.

A report is a function that takes ``(spark, data_dir)`` and reads the Parquet tables in that
directory. Reports that also write tables take an ``output_dir``, which defaults to a scratch
directory.
"""
