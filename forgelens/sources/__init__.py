"""Readers for the hourly archive files and for the Parquet tables in a data directory."""
