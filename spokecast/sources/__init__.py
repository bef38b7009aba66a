"""Readers and writers for Parquet tables, CSV files, uploaded CSV text and keyed tables."""
