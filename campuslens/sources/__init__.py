"""Readers and writers: declared-schema Parquet files, JDBC tables, report targets and text."""
