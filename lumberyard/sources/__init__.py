"""Readers and writers: Parquet tables, text, JSON lines, CSV exports, catalog tables, JDBC."""
