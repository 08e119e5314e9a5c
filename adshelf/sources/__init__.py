"""Readers and writers for CSV and JSON files, partitioned Parquet tables and the serving database."""
