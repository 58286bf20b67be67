"""Readers and writers for the line-oriented text formats and Parquet tables."""
