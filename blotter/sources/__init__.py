"""Readers and writers: Parquet tables, CSV files and JDBC databases."""
