"""Readers and writers: Parquet folder tables, CSV exports, JDBC databases, the audit log."""
