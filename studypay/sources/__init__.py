"""Readers and writers: Parquet tables, CSV files, landed documents, fetches."""
