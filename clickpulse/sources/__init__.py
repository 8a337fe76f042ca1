"""Readers: parquet tables, text files and line streams, message topics, JDBC tables."""
