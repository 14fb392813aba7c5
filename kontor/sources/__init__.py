"""Readers: Parquet with declared schemas, daily batches, CSV exports, JDBC sources and HTTP APIs."""
