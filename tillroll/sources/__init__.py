"""Readers and writers for Parquet inputs, CSV files, catalog tables and job state."""
