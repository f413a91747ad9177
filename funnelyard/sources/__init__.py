"""Readers and writers for Parquet tables, landing files, push feeds, export files and persisted tables."""
