"""Readers: parquet tables by name, delivered CSV feed files, and CSV folders as streams."""
