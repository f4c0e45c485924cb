"""Schemas, readers and writers for Parquet tables, CSV files and job stages."""
