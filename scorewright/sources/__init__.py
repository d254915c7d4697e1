"""Readers and writers of the raw feeds (parquet tables and headed CSV)."""
