"""Readers and writers: Parquet tables, map XML rows, delimited text and keyed JSON records."""
