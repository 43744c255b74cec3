"""Readers and writers: Parquet tables, raw CSV exports, stage tables and versioned tables."""
