"""Readers for CSV directories and Parquet tables, and writers for results."""
