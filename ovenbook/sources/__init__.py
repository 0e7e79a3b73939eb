"""Readers and writers for CSV, JSON, Parquet, relational tables and shared scratch space."""
