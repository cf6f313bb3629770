"""Sinks: numbered Parquet parts, CSV files and relational databases."""
