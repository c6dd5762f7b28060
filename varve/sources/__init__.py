"""Readers for declared input tables, text and CSV files, and Parquet datasets."""
