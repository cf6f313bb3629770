"""Scans and sources: given tables, uploaded CSV text, registered Parquet
folders, multi-part tables and snapshot-partitioned tables."""
