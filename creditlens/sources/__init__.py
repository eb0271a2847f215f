"""Readers and writers: the parquet tables, uploaded CSV lines, CSV export and staging."""
