"""Readers for Parquet datasets and for catalogue CSV files."""
