"""Readers and writers for Parquet directories, SQL databases, raw dumps, CSV and stored tables."""
