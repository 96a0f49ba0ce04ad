"""Readers and writers: Parquet tables, CSV, JSON landing files, JDBC."""
