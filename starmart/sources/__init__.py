"""Readers and writers for the raw site export, JSON and CSV feeds, Parquet directories and databases."""
