"""Analyses of the event log, one module per subject.

Each analysis is a function from DataFrames to a DataFrame. Its ``run_`` wrapper takes a
SparkSession and a directory of Parquet tables and applies the default settings. The matching
``_sql`` module has an equivalent DuckDB query, for validating results on data that fits one machine.
"""
