"""Readers for the registry's Parquet tables and for deliveries of semicolon-delimited files."""
