"""Readers for the audit's input data: Parquet tables, raw feed responses and CSV files."""
