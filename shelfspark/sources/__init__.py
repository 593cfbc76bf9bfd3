"""Readers and writers for log folders, Parquet and CSV tables, and tables that support upserts."""
