"""Readers and writers for text files, delimited files, Parquet tables and persisted results."""
