"""Readers and writers: declared table schemas, Parquet tables, JSON text, JDBC and image bytes."""
